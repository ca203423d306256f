"""Resonances, the completeness cube and parameter checks on planets worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skycatalog import jobs
from skycatalog.plans.analytics import completeness_by_facility, completeness_cube, method_bias, parameter_consistency
from skycatalog.plans.resonances import orbital_resonances


def _planets(spark, rows):
    return spark.createDataFrame(rows, "star_name string, pl_name string, orbital_period_days float")


def test_resonant_chains(spark):
    periods = {"A": [10.0, 20.1, 30.0, 300.0, 450.0], "B": [10.0, 10.0, 70.0], "C": [5.0, None, -1.0, float("nan"), 25.2], None: [1.0, 2.0]}
    rows = [(star, f"{star} {i}", p) for star, all_ in periods.items() for i, p in enumerate(all_)]
    got = {(r.inner_planet, r.outer_planet): (r.p, r.q, r.chain_planets) for r in orbital_resonances(_planets(spark, rows)).collect()}
    assert got == {("A 0", "A 1"): (2, 1, 3), ("A 1", "A 2"): (3, 2, 3), ("A 3", "A 4"): (3, 2, 2), ("C 0", "C 4"): (5, 1, 2)}
    scaled = _planets(spark, rows).withColumn("orbital_period_days", F.col("orbital_period_days") * 4)
    assert {(r.inner_planet, r.outer_planet): (r.p, r.q, r.chain_planets) for r in orbital_resonances(scaled).collect()} == got


def test_cube_levels_equal_their_own_groups(spark, odd):
    planets = jobs.catalog_build(spark, odd).named_planets.cache()
    cube = completeness_cube(planets).cache()
    totals = {tuple(r)[:3]: r.n for r in cube.groupBy("by_method", "by_facility", "by_year").agg(F.sum("planets").alias("n")).collect()}
    assert len(totals) == 8 and set(totals.values()) == {planets.count()}
    for by, alone in (("by_method", method_bias(planets)), ("by_facility", completeness_by_facility(planets))):
        others = [c for c in ("by_method", "by_facility", "by_year") if c != by]
        level = cube.where(F.col(by) & ~F.col(others[0]) & ~F.col(others[1])).select(*alone.columns)
        assert sorted(map(str, level.collect())) == sorted(map(str, alone.collect()))
    assert completeness_cube(planets.limit(0)).count() == 0


def test_parameters_are_compared_with_physics(spark):
    columns = ("pl_name string, star_name string, orbit_semi_major_axis_au float, orbital_period_days float, "
               "insolation_flux_earth_flux float, equilibrium_temperature_k float")
    planets = spark.createDataFrame([("a", "S", 1.0, 100.0, 2.0, 278.3), ("b", "S", 4.0, 800.0, None, -5.0), ("c", "S", 1.0, 300.0, 0.0, None),
                                     ("d", "S", None, 5.0, 1.0, 1.0), ("e", "T", 2.0, 7.0, 1.0, None), ("f", None, 1.0, 1.0, 1.0, 1.0)], columns)
    stars = spark.createDataFrame([("S", 0.0), ("T", None)], "star_name string, st_lum float")
    got = {(r.pl_name, r.law): r.ratio for r in parameter_consistency(planets, stars).collect()}
    assert got == pytest.approx({("a", "insolation"): 2.0, ("a", "temperature"): 1.0, ("a", "period"): 1.0, ("b", "period"): 1.0, ("c", "period"): 3.0})
