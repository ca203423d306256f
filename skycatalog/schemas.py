"""Column maps, labels and table schemas shared by every job.

The catalog integrates three raw sources (the archive's planet and stellar extracts
and a habitability supplement) with a planet-type cache and a table of fetched
catalog pages, and publishes five normalised tables.  The names and values below
are the ones those sources and tables use.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Planet type labels accepted by the planets table, in this order.  The first four
# are also the page keywords, tried in this order when a page is classified.
PLANET_TYPES = ("Neptune-like", "terrestrial", "gas giant", "super Earth", "Unknown")
PAGE_KEYWORD_LABELS = ("Neptune-like", "terrestrial", "gas giant", "super Earth")
UNKNOWN = "Unknown"

# Address of a planet's page in the public catalog and in the fetched test pages.
DEFAULT_PAGE_BASE = "https://science.nasa.gov/exoplanet-catalog/"
EXAMPLE_PAGE_BASE = "https://catalog.example/exoplanet-catalog/"
# Address of the 3-D visualisation of a planet (generated column of planets).
VISUALIZATION_BASE = "https://eyes.nasa.gov/apps/exo/#/planet/"

# Cell texts that the supplement reader treats as missing (pandas' default set).
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)
# A numeric supplement cell: plain decimal or exponent form.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Planet catalog extract: source column -> working column.
CATALOG_COLUMNS = {
    "hostname": "star_name_api",
    "pl_name": "pl_name",
    "disc_year": "discovery_year",
    "pl_orbper": "orbital_period_days",
    "pl_orbsmax": "orbit_semi_major_axis_au",
    "pl_rade": "planet_radius_earth_radii",
    "pl_masse": "planet_mass_earth_masses",
    "pl_orbeccen": "orbit_eccentricity",
    "pl_eqt": "equilibrium_temperature_k",
    "pl_insol": "insolation_flux_earth_flux",
}
CATALOG_REQUIRED = ("hostname", "pl_name")
CATALOG_MEASURES = tuple(v for k, v in CATALOG_COLUMNS.items()
                         if k not in ("hostname", "pl_name", "disc_year"))

# Stellar host measurements.
STELLAR_MEASURES = ("st_teff", "st_lum", "st_age", "st_met")
STELLAR_REQUIRED = ("hostname", "sy_name")

# Habitability supplement: source column -> working column.
SUPPLEMENT_TEXT_COLUMNS = {
    "P_NAME": "pl_name_local",
    "P_DETECTION": "detection_method_name",
    "P_DISCOVERY_FACILITY": "facility_name",
    "S_CONSTELLATION_ENG": "constellation_en",
}
SUPPLEMENT_NUMBER_COLUMNS = {
    "P_ESI": "esi",
    "S_DISTANCE": "distance_pc",
    "S_HZ_CON_MIN": "hz_conservative_inner_au",
    "S_HZ_CON_MAX": "hz_conservative_outer_au",
    "S_HZ_OPT_MIN": "hz_optimistic_inner_au",
    "S_HZ_OPT_MAX": "hz_optimistic_outer_au",
}
SUPPLEMENT_REQUIRED = tuple(SUPPLEMENT_TEXT_COLUMNS) + tuple(SUPPLEMENT_NUMBER_COLUMNS)

CACHE_REQUIRED = ("pl_name", "planet_type")
PAGES_REQUIRED = ("url", "status", "html")

HZ_BOUNDS = ("hz_conservative_inner_au", "hz_conservative_outer_au",
             "hz_optimistic_inner_au", "hz_optimistic_outer_au")

# Working schemas of the ingested sources.
CATALOG_SCHEMA = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("star_name_api", T.StringType()),
    T.StructField("pl_name", T.StringType()),
    T.StructField("discovery_year", T.IntegerType()),
] + [T.StructField(c, T.DoubleType()) for c in CATALOG_MEASURES])

SUPPLEMENT_SCHEMA = T.StructType(
    [T.StructField("row_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in SUPPLEMENT_TEXT_COLUMNS.values()]
    + [T.StructField(c, T.DoubleType()) for c in SUPPLEMENT_NUMBER_COLUMNS.values()])

STARS_SOURCE_SCHEMA = T.StructType(
    [T.StructField("system_key", T.StringType()), T.StructField("star_name", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in STELLAR_MEASURES])

CACHE_SCHEMA = T.StructType([
    T.StructField("pl_name", T.StringType()),
    T.StructField("planet_type", T.StringType()),
])

# The five published tables (32-bit floats, as stored).
DETECTION_METHODS_SCHEMA = T.StructType([
    T.StructField("method_id", T.IntegerType()),
    T.StructField("method_name", T.StringType()),
])
DISCOVERY_FACILITIES_SCHEMA = T.StructType([
    T.StructField("facility_id", T.IntegerType()),
    T.StructField("facility_name", T.StringType()),
])
SYSTEMS_SCHEMA = T.StructType(
    [T.StructField("system_key", T.StringType()), T.StructField("constellation_en", T.StringType()),
     T.StructField("distance_pc", T.FloatType())]
    + [T.StructField(c, T.FloatType()) for c in HZ_BOUNDS])
STARS_SCHEMA = T.StructType(
    [T.StructField("star_name", T.StringType()), T.StructField("system_key", T.StringType())]
    + [T.StructField(c, T.FloatType()) for c in STELLAR_MEASURES])
PLANETS_SCHEMA = T.StructType(
    [T.StructField("pl_name", T.StringType()), T.StructField("star_name", T.StringType()),
     T.StructField("method_id", T.IntegerType()), T.StructField("facility_id", T.IntegerType()),
     T.StructField("planet_type", T.StringType()), T.StructField("discovery_year", T.IntegerType())]
    + [T.StructField(c, T.FloatType()) for c in CATALOG_MEASURES]
    + [T.StructField("esi", T.FloatType()), T.StructField("visualization_url", T.StringType())])

TABLE_SCHEMAS = {
    "detection_methods": DETECTION_METHODS_SCHEMA,
    "discovery_facilities": DISCOVERY_FACILITIES_SCHEMA,
    "systems": SYSTEMS_SCHEMA,
    "stars": STARS_SCHEMA,
    "planets": PLANETS_SCHEMA,
}
# Publication order: parents before children.
TABLE_ORDER = ("detection_methods", "discovery_facilities", "systems", "stars", "planets")
TABLE_KEYS = {
    "detection_methods": "method_id",
    "discovery_facilities": "facility_id",
    "systems": "system_key",
    "stars": "star_name",
    "planets": "pl_name",
}
