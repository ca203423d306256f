"""A small catalog for the load scenarios: three hosts, one of them a component of a double star.

All names and values are invented for these tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycatalog.operators.relational import conform
from skycatalog.plans.build import build_lookup, build_named_planets, build_stars, build_systems, label_planets, with_lookup_ids
from skycatalog.plans.merge import MERGED_COLUMNS
from skycatalog.schemas import STARS_SOURCE_SCHEMA

TEXT = {"star_name_api", "pl_name", "detection_method_name", "facility_name", "constellation_en", "planet_type"}
SHORT = {"host": "star_name_api", "name": "pl_name", "method": "detection_method_name", "facility": "facility_name",
         "type": "planet_type", "axis": "orbit_semi_major_axis_au", "radius": "planet_radius_earth_radii",
         "mass": "planet_mass_earth_masses", "in_constellation": "constellation_en", "parsecs": "distance_pc"}

# Host, system, temperature, log luminosity.
STARS = {"Ostrin 12": ("Ostrin 12", 6400.0, 0.0), "Velmar A": ("Velmar A", 3900.0, -2.0), "Quorl": ("Quorl", 9100.0, 2.0),
         "Velmar B": ("Velmar A", 2500.0, -2.0)}


def planet(name: str, host: str, **values) -> dict:
    return {"name": name, "host": host, "method": "Imaging", "facility": "Mount Corvel", "type": "Unknown", **values}


PLANETS = [
    planet("Ostrin 12 d", "Ostrin 12", axis=2.25, radius=2.0, mass=16.0, esi=0.25, parsecs=100.0, type="Neptune-like"),
    planet("Ostrin 12 b", "Ostrin 12", axis=1.5, radius=2.0, mass=8.0, esi=0.75, parsecs=100.0, type="super Earth"),
    planet("Velmar A b", "Velmar A", axis=0.5, esi=0.5, parsecs=8.0, method="Microlensing", facility="Halden Array"),
    planet("Quorl b", "Quorl", radius=10.0, mass=500.0, parsecs=40.0, type="gas giant"),
    planet("Ostrin 12 c", "Ostrin 12", axis=1.75, esi=0.5, parsecs=100.0, type="terrestrial"),
]


def star_rows(spark: SparkSession, stars: dict = STARS) -> DataFrame:
    rows = [(name, *values) for name, values in stars.items()]
    return conform(spark.createDataFrame(rows, "star_name string, system_key string, st_teff double, st_lum double"),
                   STARS_SOURCE_SCHEMA)


def merged_rows(spark: SparkSession, planets: list[dict] = PLANETS) -> DataFrame:
    """Merged rows of the planets in their order, with `planet_type`; what a planet lacks is NULL."""
    columns = [*MERGED_COLUMNS, "planet_type"]
    kinds = {"discovery_year": "int", "row_no": "long", "supp_row_no": "long", **dict.fromkeys(TEXT, "string")}
    named = [{SHORT.get(k, k): v for k, v in p.items()} | {"row_no": i} for i, p in enumerate(planets)]
    return spark.createDataFrame([tuple(p.get(c) for c in columns) for p in named],
                                 ", ".join(f"{c} {kinds.get(c, 'double')}" for c in columns))


def load(spark: SparkSession, planets: list[dict] = PLANETS, stars: dict = STARS, check: bool = True) -> dict[str, DataFrame]:
    """The five tables built from the planets and stars."""
    merged = merged_rows(spark, planets)
    methods = build_lookup(merged, "detection_method_name", "method_id", "method_name")
    facilities = build_lookup(merged, "facility_name", "facility_id", "facility_name")
    systems = build_systems(merged)
    stored = build_stars(star_rows(spark, stars), systems)
    labels = merged.where(F.col("pl_name").isNotNull()).select("pl_name", "planet_type")
    named = label_planets(build_named_planets(merged, stored), labels, check=check)
    return {"detection_methods": methods, "discovery_facilities": facilities, "systems": systems, "stars": stored,
            "planets": with_lookup_ids(named, methods, facilities)}
