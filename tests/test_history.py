"""Every refresh can be rebuilt from the history, and the updated summary equals a recount."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skycatalog import jobs
from skycatalog.operators.intervals import first_so_far, merge_periods
from skycatalog.plans import edits as edit_plans
from skycatalog.plans import running_summary
from skycatalog.plans.build import CatalogBuild
from skycatalog.plans.details import discovery_summary, with_lookup_names
from skycatalog.plans.history import planet_history, planets_at
from skycatalog.sources.tables import load_sources
from tests import fixture
from tests.compare import assert_rows_match

REFRESHES = ["2019-01-01 00:00:00", "2024-01-01 00:00:00", "2026-08-01 00:00:00"]


@pytest.mark.parametrize("folder", ["sample", "odd"])
def test_history_rebuilds_each_refresh(spark, request, folder):
    sources = load_sources(spark, request.getfixturevalue(folder))
    found = planet_history(CatalogBuild(sources), sources.catalog_edits, REFRESHES).cache()
    for time in REFRESHES:
        at = F.to_timestamp(F.lit(time))
        build = CatalogBuild(sources, catalog_where=F.col("rowupdate") < at)
        want = edit_plans.apply_catalog_edits(build.systems, build.stars, build.typed_planets,
                                              sources.catalog_edits.where(F.col("edited_at") < at))["planets"]
        assert_rows_match(planets_at(found, time).select(*want.columns).collect(), want.collect())
    rows = sorted(found.collect(), key=lambda r: (r.pl_name, r.valid_from))
    # No two periods that touch are alike.
    assert all(a[3:] != b[3:] for a, b in zip(rows, rows[1:]) if a.pl_name == b.pl_name and a.valid_to == b.valid_from)


def test_periods(spark):
    rows = spark.createDataFrame([("a", 0, 1, "x"), ("a", 1, 2, "x"), ("a", 2, 3, None), ("a", 3, 5, None), ("a", 6, 7, None), ("b", 0, 1, "x")],
                                 "k string, s int, e int, v string")
    assert sorted(map(tuple, merge_periods(rows, "k", "s", "e").collect()), key=str) == [
        ("a", 0, 2, "x"), ("a", 2, 5, None), ("a", 6, 7, None), ("b", 0, 1, "x")]
    rows = spark.createDataFrame([("a", 0, 5), ("a", 0, 7), ("a", 1, 6), ("a", 2, 1), ("a", 3, 2)], "k string, t int, o int")
    assert sorted(map(tuple, first_so_far(rows, "k", "t", ["o"], "s", "e").collect())) == [("a", 1, 2, None), ("a", 5, 0, 2)]


def _recount(tables):
    named = with_lookup_names(tables["planets"], tables["detection_methods"], tables["discovery_facilities"])
    return discovery_summary(named, tables["stars"], tables["systems"]).collect()


def test_updated_summary_equals_a_recount(spark):
    before = fixture.load(spark)
    planets = [p | {"esi": 0.125} if p["name"] == "Ostrin 12 d" else p for p in fixture.PLANETS[::-1] if p["name"] != "Quorl b"]
    after = fixture.load(spark, planets + [fixture.planet("Velmar A c", "Velmar A", method=None, parsecs=9.0, esi=0.5),
                                           fixture.planet("Ostrin 12 e", "Ostrin 12", axis=3.0)])
    # A deleted system and a deleted star leave their planets without a distance.
    after["systems"] = after["systems"].where("system_key <> 'Velmar A'")
    state = running_summary.summary_state(before)
    updated = running_summary.updated_state(state, before, after)
    got = running_summary.update_discovery_summary(state, updated)
    columns = ["method_name", "facility_name", "number_of_planets", "average_esi", "average_sma_au", "average_distance_pc"]
    assert_rows_match(got.where("number_of_planets > 0").select(*columns).collect(), _recount(after))
    earlier = {(r.method_name, r.facility_name): r.number_of_planets for r in _recount(before)}
    assert {(r.method_name, r.facility_name): r.previous_planets for r in got.collect() if r.previous_planets} == earlier
    assert {(r.previous_planets, r.average_esi) for r in got.where("number_of_planets = 0").collect()} <= {(n, None) for n in earlier.values()}
    # Taking everything out leaves exact zeros.
    emptied = running_summary.updated_state(state, before, {name: table.limit(0) for name, table in before.items()})
    assert {v for r in emptied.drop("method_name", "facility_name").collect() for v in r if v is not None} == {0}


def test_summary_job_equals_a_recount_of_its_snapshot(spark, sample, tmp_path):
    got = jobs.update_discovery_summary(spark, sample, out_root=str(tmp_path))
    recount = jobs.discovery_summary(spark, str(tmp_path))
    assert_rows_match(got.where("number_of_planets > 0").select(*recount.columns).collect(), recount.collect())
