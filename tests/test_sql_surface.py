"""The SQL surface agrees with the DataFrame jobs and column functions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from skycatalog import jobs
from skycatalog.functions import astro
from skycatalog.functions.catalog_sql import function_names, register_catalog_sql
from skycatalog.plans import details


@pytest.fixture(scope="module")
def build(spark, medium):
    b = jobs.catalog_build(spark, medium)
    register_catalog_sql(spark, b.tables())
    return b


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_thirteen_functions():
    assert len(function_names()) == 13


def test_pure_functions_match_column_functions(spark, build):
    # Odd inputs: NULL, zero, negative, tiny and huge values, and exact class edges.
    values = [None, 0.0, -1.0, 1e-30, 0.5, 1.0, 2399.9, 2400.0, 5200.0, 29999.0, 30000.0, 3.4e38, 1.7]
    rows = [(a, b) for a in values for b in values]
    df = spark.createDataFrame(rows, "x double, y double")
    df.createOrReplaceTempView("odd_inputs")
    c = F.col
    x32, y32 = c("x").cast("float"), c("y").cast("float")
    expected = df.select(
        astro.planet_density(c("x"), c("y")).alias("density"),
        astro.parsec_to_ly(c("x")).alias("ly"),
        astro.spectral_class(c("x")).alias("cls"),
        astro.hz_bound(x32, "hz_conservative_inner_au").alias("ci"),
        astro.hz_bound(x32, "hz_optimistic_outer_au").alias("oo"),
        astro.hz_status_catalog(c("x"), c("y"), F.lit(2.0), F.lit(0.1), F.lit(3.0)).alias("st_csv"),
        astro.hz_status_calculated(c("x"), y32).alias("st_calc"),
    ).collect()
    got = spark.sql("""
        SELECT calculate_planet_density(x, y) AS density, convert_pc_to_ly(x) AS ly,
               classify_star_by_temp(x) AS cls, calculate_hz_conservative_inner(x) AS ci,
               calculate_hz_optimistic_outer(x) AS oo,
               check_hz_status_csv(x, y, 2.0, 0.1, 3.0) AS st_csv,
               check_hz_status_calculated(x, y) AS st_calc
        FROM odd_inputs""").collect()
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert all(_same(a, b) for a, b in zip(g, e)), (g, e)


def test_hz_distance_guards(spark, build):
    row = spark.sql("""SELECT _calculate_hz_distance(4.0, 2.0) AS ok, _calculate_hz_distance(-1.0, 1.0) AS neg,
                              _calculate_hz_distance(1.0, 0.0) AS zero, _calculate_hz_distance(NULL, 1.0) AS n""").first()
    assert (row.ok, row.neg, row.zero, row.n) == (1.0, None, None, None)


def test_details_view_matches_job(spark, build, medium):
    got = {tuple(r) for r in spark.sql("SELECT * FROM v_planet_details_comparison").collect()}
    want = {tuple(r) for r in jobs.planet_details(spark, medium).collect()}
    assert got == want


def test_summary_view_matches_job(spark, build, medium):
    got = [tuple(r) for r in spark.sql("SELECT * FROM v_discovery_summary").collect()]
    want = [tuple(r) for r in jobs.discovery_summary(spark, medium).collect()]
    assert got == want


def test_planet_order_function_matches_window(spark, build):
    got = spark.sql("""SELECT pl_name, get_planet_order_in_system(pl_name, star_name) AS o FROM planets""")
    want = details.planet_order_in_star(build.planets).select("pl_name", F.col("planet_order_in_system").alias("o"))
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.collect()}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan


def test_planet_order_function_edges(spark, build):
    some = build.planets.where(F.col("star_name").isNotNull()).select("pl_name", "star_name").first()
    row = spark.sql(f"""SELECT get_planet_order_in_system(NULL, '{some.star_name}') AS a,
                               get_planet_order_in_system('{some.pl_name}', NULL) AS b,
                               get_planet_order_in_system('{some.pl_name}', 'no such star') AS c""").first()
    assert (row.a, row.b, row.c) == (None, None, None)


@pytest.mark.parametrize("fn, table, id_col, name_col", [
    ("get_facility_planet_count", "discovery_facilities", "facility_id", "facility_name"),
    ("get_method_planet_count", "detection_methods", "method_id", "method_name"),
])
def test_count_functions_match_jobs(spark, build, fn, table, id_col, name_col):
    got = spark.sql(f"SELECT {id_col}, {fn}({id_col}) AS n FROM {table}").collect()
    lookup = getattr(build, table)
    want = details.planet_counts(build.planets, lookup, id_col, name_col).collect()
    assert {(r[0], r[1]) for r in got} == {(r[id_col], r["planet_count"]) for r in want}
    assert spark.sql(f"SELECT {fn}(NULL) AS n, {fn}(-5) AS m").first() == (0, 0)
