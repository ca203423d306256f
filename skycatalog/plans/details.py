"""The planet details view, the discovery summary and the per-table derivations.

Planets reach their system through their star (planet -> star -> system), never
through the planet's own host name.  Lookups join by id.  All joins are left
joins on keys, so a planet without a star or system keeps its row with NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skycatalog.functions import astro
from skycatalog.operators.relational import rank_within_groups
from skycatalog.schemas import HZ_BOUNDS

DETAIL_COLUMNS = [
    "pl_name", "planet_type", "discovery_year", "orbital_period_days", "orbit_semi_major_axis_au",
    "planet_radius_earth_radii", "planet_mass_earth_masses", "orbit_eccentricity",
    "equilibrium_temperature_k", "insolation_flux_earth_flux", "esi", "visualization_url",
    "density_kgm3", "planet_order_in_system", "hz_status_from_csv", "hz_status_calculated",
    "detection_method", "discovery_facility", "star_name", "star_temperature_k",
    "star_spectral_class_approx", "star_luminosity_logsol", "star_age_gyr", "star_metallicity_dex",
    "system_key", "constellation", "distance_pc", "distance_ly", *HZ_BOUNDS,
]

AXIS = "orbit_semi_major_axis_au"


def planet_order(planets: DataFrame) -> DataFrame:
    """Planets with planet_order_in_system: position around their star by axis (NULL axes last),
    ties by name; NULL for a planet without a star."""
    return rank_within_groups(planets, "star_name",
                              [F.asc_nulls_last(AXIS), F.asc("pl_name")], "planet_order_in_system")


def with_star_and_system(planets: DataFrame, stars: DataFrame, systems: DataFrame,
                         star_cols: list[str], system_cols: list[str]) -> DataFrame:
    """Left-join each planet to its star and, through the star's system_key, to the system."""
    s = stars.select("star_name", F.col("system_key").alias("_star_system"), *star_cols)
    sy = systems.select(F.col("system_key").alias("_star_system"), *system_cols)
    return planets.join(s, "star_name", "left").join(sy, "_star_system", "left")


def with_lookup_names(planets: DataFrame, methods: DataFrame, facilities: DataFrame) -> DataFrame:
    """Left-join method and facility names by id."""
    return planets.join(methods, "method_id", "left").join(facilities, "facility_id", "left")


def planet_details(planets: DataFrame, stars: DataFrame, systems: DataFrame) -> DataFrame:
    """One wide row per named planet: planet, star, system, discovery names and derived values."""
    return unranked_details(planet_order(planets), stars, systems)


def unranked_details(planets: DataFrame, stars: DataFrame, systems: DataFrame) -> DataFrame:
    """The detail columns that need no look at other planets.

    planet_type and planet_order_in_system appear only if the planets carry them.
    """
    joined = with_star_and_system(
        planets, stars, systems, ["st_teff", "st_lum", "st_age", "st_met"],
        ["system_key", "constellation_en", "distance_pc", *HZ_BOUNDS])
    c = F.col
    derived = {
        "detection_method": c("method_name"),
        "discovery_facility": c("facility_name"),
        "density_kgm3": astro.planet_density(c("planet_radius_earth_radii"), c("planet_mass_earth_masses")),
        "hz_status_from_csv": astro.hz_status_catalog(c(AXIS), *[c(b) for b in HZ_BOUNDS]),
        "hz_status_calculated": astro.hz_status_calculated(c(AXIS), c("st_lum")),
        "star_temperature_k": c("st_teff"),
        "star_spectral_class_approx": astro.spectral_class(c("st_teff")),
        "star_luminosity_logsol": c("st_lum"),
        "star_age_gyr": c("st_age"),
        "star_metallicity_dex": c("st_met"),
        "constellation": c("constellation_en"),
        "distance_ly": astro.parsec_to_ly(c("distance_pc")),
    }
    return joined.select(*[derived.get(name, c(name)).alias(name) for name in DETAIL_COLUMNS
                           if name in derived or name in joined.columns])


def discovery_summary(planets: DataFrame, stars: DataFrame, systems: DataFrame) -> DataFrame:
    """Planets, mean ESI, mean axis and mean system distance per (method, facility), most planets first."""
    joined = with_star_and_system(
        planets.select("pl_name", "star_name", "method_name", "facility_name", "esi", AXIS),
        stars, systems, [], ["distance_pc"])
    summary = joined.groupBy("method_name", "facility_name").agg(
        F.count("pl_name").alias("number_of_planets"),
        F.avg("esi").alias("average_esi"),
        F.avg(AXIS).alias("average_sma_au"),
        F.avg("distance_pc").alias("average_distance_pc"))
    return summary.orderBy(F.desc("number_of_planets"), "method_name", "facility_name")


def planet_densities(planets: DataFrame) -> DataFrame:
    return planets.select("pl_name", astro.planet_density(
        F.col("planet_radius_earth_radii"), F.col("planet_mass_earth_masses")).alias("density_kgm3"))


def system_distances_ly(systems: DataFrame) -> DataFrame:
    return systems.select("system_key", "distance_pc", astro.parsec_to_ly(F.col("distance_pc")).alias("distance_ly"))


def star_spectral_classes(stars: DataFrame) -> DataFrame:
    return stars.select("star_name", "st_teff", astro.spectral_class(F.col("st_teff")).alias("spectral_class"))


def star_habitable_zones(stars: DataFrame) -> DataFrame:
    bounds = astro.hz_bounds(F.col("st_lum"))
    return stars.select("star_name", "st_lum", *[bounds[b].alias(b) for b in HZ_BOUNDS])


def hz_status_catalog(planets: DataFrame, stars: DataFrame, systems: DataFrame) -> DataFrame:
    joined = with_star_and_system(planets.select("pl_name", "star_name", AXIS), stars, systems, [], list(HZ_BOUNDS))
    return joined.select("pl_name", astro.hz_status_catalog(
        F.col(AXIS), *[F.col(b) for b in HZ_BOUNDS]).alias("hz_status_from_csv"))


def hz_status_calculated(planets: DataFrame, stars: DataFrame) -> DataFrame:
    joined = planets.select("pl_name", "star_name", AXIS).join(stars.select("star_name", "st_lum"), "star_name", "left")
    return joined.select("pl_name", astro.hz_status_calculated(F.col(AXIS), F.col("st_lum")).alias(
        "hz_status_calculated"))


def planet_order_in_star(planets: DataFrame) -> DataFrame:
    return planet_order(planets.select("pl_name", "star_name", AXIS)).select(
        "pl_name", "star_name", "planet_order_in_system")


def planet_counts(planets: DataFrame, lookup: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Planets per lookup row, zero for rows no planet uses; named planets are counted by name."""
    key = name_col if name_col in planets.columns else id_col
    counts = planets.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return (lookup.join(counts, key, "left")
            .select(id_col, name_col, F.coalesce(F.col("_n"), F.lit(0)).cast(T.LongType()).alias("planet_count")))


def lookup_planet(planets: DataFrame, stars: DataFrame, systems: DataFrame, name: str) -> DataFrame:
    """Detail row of the planet named exactly `name` (one row or none).

    Its orbital position is one more than the number of its star's planets that come before it.
    """
    one = planets.where(F.col("pl_name") == F.lit(name))
    others = planets.select(F.col("star_name").alias("_star"), F.col(AXIS).alias("_axis"),
                            F.col("pl_name").alias("_name"))
    axis, other = F.col(AXIS), F.col("_axis")
    before = ((other < axis) | (other.isNotNull() & axis.isNull())
              | (other.eqNullSafe(axis) & (F.col("_name") < F.col("pl_name"))))
    place = (one.select("pl_name", "star_name", AXIS).join(others, F.col("star_name") == F.col("_star"))
             .groupBy("pl_name").agg((F.count_if(before) + 1).cast("int").alias("planet_order_in_system")))
    return unranked_details(one.join(place, "pl_name", "left"), stars, systems).select(
        "pl_name", "planet_type", "star_name", "system_key", "density_kgm3", "planet_order_in_system",
        "hz_status_from_csv", "hz_status_calculated", "star_spectral_class_approx", "distance_ly")
