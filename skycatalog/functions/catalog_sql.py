"""The catalog's SQL surface: its tables, views and functions callable from `spark.sql`.

`register_catalog_sql` registers, for one session:
  * the five tables as temporary views (detection_methods, discovery_facilities,
    systems, stars, planets) and `planet_order`, each planet's position around its star;
  * the views `v_planet_details_comparison` and `v_discovery_summary`;
  * thirteen SQL functions.  Ten are pure expressions over their arguments (density,
    distance, spectral class, habitable-zone bounds and statuses).  Three read the
    planets table: `get_planet_order_in_system`, `get_facility_planet_count` and
    `get_method_planet_count`.  Their bodies are equality-correlated scalar
    subqueries, which Spark rewrites into an aggregate and a join, so calling them
    over a whole table is one shuffle, not a query per row.

The pure functions compute in 32-bit floats exactly as the column functions in
`skycatalog.functions.astro` do, so SQL and DataFrame results agree to the bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skycatalog.plans.details import discovery_summary, planet_details, planet_order_in_star, with_lookup_names

# Pure functions: name, typed parameters, result type, body.  Each body casts to
# FLOAT where the column version rounds to a float.
PURE_FUNCTIONS = (
    ("calculate_planet_density", "radius FLOAT, mass FLOAT", "FLOAT",
     "CASE WHEN radius > 0 AND mass > 0 THEN CAST(try_divide("
     "CAST(mass * CAST(5.972e24D AS FLOAT) AS DOUBLE), "
     "CAST(CAST(4.0D / 3.0D * pi() * power(radius * CAST(6371000.0D AS FLOAT), 3) AS FLOAT) AS DOUBLE)"
     ") AS FLOAT) END"),
    ("convert_pc_to_ly", "distance_pc FLOAT", "FLOAT",
     "distance_pc * CAST(3.26156D AS FLOAT)"),
    ("classify_star_by_temp", "teff FLOAT", "STRING",
     "CASE WHEN teff IS NULL THEN 'Unknown' WHEN teff >= 30000 THEN 'O' WHEN teff >= 10000 THEN 'B' "
     "WHEN teff >= 7500 THEN 'A' WHEN teff >= 6000 THEN 'F' WHEN teff >= 5200 THEN 'G' "
     "WHEN teff >= 3700 THEN 'K' WHEN teff >= 2400 THEN 'M' ELSE 'Cooler than M' END"),
    ("_calculate_hz_distance", "lum FLOAT, seff FLOAT", "FLOAT",
     "CASE WHEN lum >= 0 AND seff > 0 THEN CAST(sqrt(CAST(lum AS DOUBLE)) / CAST(seff AS DOUBLE) AS FLOAT) END"),
    ("calculate_hz_conservative_inner", "log_lum FLOAT", "FLOAT",
     "_calculate_hz_distance(CAST(power(10.0D, log_lum) AS FLOAT), CAST(1.1D AS FLOAT))"),
    ("calculate_hz_conservative_outer", "log_lum FLOAT", "FLOAT",
     "_calculate_hz_distance(CAST(power(10.0D, log_lum) AS FLOAT), CAST(0.53D AS FLOAT))"),
    ("calculate_hz_optimistic_inner", "log_lum FLOAT", "FLOAT",
     "_calculate_hz_distance(CAST(power(10.0D, log_lum) AS FLOAT), CAST(1.78D AS FLOAT))"),
    ("calculate_hz_optimistic_outer", "log_lum FLOAT", "FLOAT",
     "_calculate_hz_distance(CAST(power(10.0D, log_lum) AS FLOAT), CAST(0.4D AS FLOAT))"),
    ("check_hz_status_csv",
     "orbit FLOAT, con_inner FLOAT, con_outer FLOAT, opt_inner FLOAT, opt_outer FLOAT", "STRING",
     "CASE WHEN orbit IS NULL OR con_inner IS NULL THEN 'Unknown' "
     "WHEN orbit BETWEEN con_inner AND con_outer THEN 'Conservative' "
     "WHEN orbit BETWEEN opt_inner AND opt_outer THEN 'Optimistic' ELSE 'Outside' END"),
    ("check_hz_status_calculated", "orbit FLOAT, log_lum FLOAT", "STRING",
     "CASE WHEN orbit IS NULL OR log_lum IS NULL THEN 'Unknown (Input Missing)' "
     "WHEN calculate_hz_conservative_inner(log_lum) IS NULL THEN 'Unknown (HZ Calc Failed)' "
     "WHEN orbit BETWEEN calculate_hz_conservative_inner(log_lum) "
     "AND calculate_hz_conservative_outer(log_lum) THEN 'Conservative' "
     "WHEN orbit BETWEEN calculate_hz_optimistic_inner(log_lum) "
     "AND calculate_hz_optimistic_outer(log_lum) THEN 'Optimistic' ELSE 'Outside' END"),
)

# Functions that read the registered tables.  A NULL argument gives NULL (order)
# or 0 (counts); an unknown planet or star pair gives NULL.  Every body aggregates
# (a planet name is unique, so max() is the one rank), which lets Spark plan an
# equi-join on the correlated keys instead of a nested-loop join.
TABLE_FUNCTIONS = (
    ("get_planet_order_in_system", "target_pl_name STRING, target_star_name STRING", "INT",
     "CASE WHEN target_pl_name IS NULL OR target_star_name IS NULL THEN CAST(NULL AS INT) ELSE "
     "(SELECT max(o.planet_order_in_system) FROM planet_order o "
     "WHERE o.pl_name = target_pl_name AND o.star_name = target_star_name) END"),
    ("get_facility_planet_count", "target_facility_id INT", "INT",
     "CASE WHEN target_facility_id IS NULL THEN 0 ELSE "
     "(SELECT CAST(count(*) AS INT) FROM planets p WHERE p.facility_id = target_facility_id) END"),
    ("get_method_planet_count", "target_method_id INT", "INT",
     "CASE WHEN target_method_id IS NULL THEN 0 ELSE "
     "(SELECT CAST(count(*) AS INT) FROM planets p WHERE p.method_id = target_method_id) END"),
)

TABLE_NAMES = ("detection_methods", "discovery_facilities", "systems", "stars", "planets")


def _create_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def register_catalog_sql(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Register the tables, views and functions for SQL; return the registered view names.

    `tables` maps the five table names to their DataFrames (for example a build's
    `tables()` or the tables read back from a published snapshot).
    """
    missing = [name for name in TABLE_NAMES if name not in tables]
    if missing:
        raise ValueError(f"tables lack: {', '.join(missing)}")
    views = {name: tables[name] for name in TABLE_NAMES}
    planets, stars, systems = tables["planets"], tables["stars"], tables["systems"]
    named = with_lookup_names(planets, tables["detection_methods"], tables["discovery_facilities"])
    views["planet_order"] = planet_order_in_star(planets)
    views["v_planet_details_comparison"] = planet_details(named, stars, systems)
    views["v_discovery_summary"] = discovery_summary(named, stars, systems)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for name, params, returns, body in PURE_FUNCTIONS + TABLE_FUNCTIONS:
        _create_function(spark, name, params, returns, body)
    return list(views)


# Per planet, the catalog's SQL functions applied over the details view and the planets table.
PLANET_REPORT_SQL = """
SELECT d.pl_name,
       get_planet_order_in_system(d.pl_name, d.star_name) AS planet_order_in_system,
       calculate_planet_density(d.planet_radius_earth_radii, d.planet_mass_earth_masses) AS density_kgm3,
       check_hz_status_csv(d.orbit_semi_major_axis_au, d.hz_conservative_inner_au, d.hz_conservative_outer_au,
                           d.hz_optimistic_inner_au, d.hz_optimistic_outer_au) AS hz_status_from_csv,
       check_hz_status_calculated(d.orbit_semi_major_axis_au, d.star_luminosity_logsol) AS hz_status_calculated,
       classify_star_by_temp(d.star_temperature_k) AS star_spectral_class_approx,
       convert_pc_to_ly(d.distance_pc) AS distance_ly,
       get_method_planet_count(p.method_id) AS method_planet_count,
       get_facility_planet_count(p.facility_id) AS facility_planet_count
FROM v_planet_details_comparison d JOIN planets p ON p.pl_name = d.pl_name
"""


def planet_sql_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Register the SQL surface over `tables` and run PLANET_REPORT_SQL."""
    register_catalog_sql(spark, tables)
    return spark.sql(PLANET_REPORT_SQL)


def function_names() -> list[str]:
    return [f[0] for f in PURE_FUNCTIONS + TABLE_FUNCTIONS]
