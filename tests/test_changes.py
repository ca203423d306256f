"""Differences between snapshots, and analyses over published tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import fields

from pyspark.sql import functions as F

from skycatalog import jobs
from skycatalog.plans import enrich
from skycatalog.plans.changes import snapshot_diff
from tests import fixture, raw


def _changes(earlier, later):
    return {(r.table_name, r.row_key): (r.change, r.changed_columns) for r in snapshot_diff(earlier, later).collect()}


def test_only_real_changes_are_listed(spark):
    before = fixture.load(spark)
    # The other order gives the methods and facilities other ids; that changes no planet.
    moved = [fixture.PLANETS[2], *fixture.PLANETS[:2], *fixture.PLANETS[3:]]
    after = fixture.load(spark, [p | {"radius": 10.5, "method": "Transit"} if p["name"] == "Quorl b" else p for p in moved
                                 if p["name"] != "Ostrin 12 c"] + [fixture.planet("Quorl c", "Quorl")])
    found = _changes(before, after)
    assert {k[1]: v for k, v in found.items() if k[0] == "planets"} == {
        "Quorl b": ("changed", ["method_id", "planet_radius_earth_radii"]),
        "Ostrin 12 c": ("removed", None), "Quorl c": ("added", None)}
    assert {k[1]: v[0] for k, v in found.items() if k[0] == "detection_methods"} == {"1": "changed", "2": "changed", "3": "added"}
    assert not [k for k in found if k[0] in ("systems", "stars")]
    rounding = {**before, "systems": before["systems"].withColumn("distance_pc", (F.col("distance_pc") * 1.0000001).cast("float"))}
    assert _changes(before, rounding) == {}


def test_everything_is_new_without_an_earlier_snapshot(spark):
    tables = fixture.load(spark)
    found = _changes(None, tables)
    assert len(found) == sum(t.count() for t in tables.values()) and {v[0] for v in found.values()} == {"added"}


def test_published_tables_answer_like_the_sources(spark, sample, tmp_path):
    jobs.run_full_refresh(spark, sample, out_root=str(tmp_path))
    for job in (jobs.planet_details, jobs.discovery_summary, jobs.method_planet_count, jobs.hz_status_comparison):
        assert sorted(map(str, job(spark, str(tmp_path)).collect())) == sorted(map(str, job(spark, sample).collect())), job


def test_dashboards_add_up_to_the_published_planets(spark, sample, tmp_path):
    figures = jobs.publish_dashboards(spark, sample, str(tmp_path))
    sums = figures.where("measure = 'planets'").groupBy("dashboard").agg(F.sum("value").alias("n")).collect()
    assert {r.dashboard: r.n for r in sums} == dict.fromkeys(
        ("hz_comparison", "esi_completeness", "method_bias"), jobs.build_planets(spark, str(tmp_path)).count())


def test_the_later_snapshot_looks_up_only_unanswered_pages(spark, tmp_path, monkeypatch):
    later = dt.datetime(2026, 6, 1)
    made_up = raw.sources(
        spark, [raw.planet(1, "A", "A b"), raw.planet(2, "A", "A c"), raw.planet(3, "A", "A d", updated=later)],
        stellar=[raw.star("A", "A")], pages=[raw.page("A b", "a super Earth"), raw.page("A c", "", 503), raw.page("A d", "a gas giant")])
    for field in fields(made_up):
        getattr(made_up, field.name).write.parquet(f"{tmp_path}/in/{field.name}.parquet")
    looked_up, look_up = [], enrich.lookup_worklist

    def recording(worklist, pages):
        looked_up.append({r.pl_name for r in worklist.collect()})
        return look_up(worklist, pages)

    monkeypatch.setattr(enrich, "lookup_worklist", recording)
    rows = jobs.update_discovery_summary(spark, f"{tmp_path}/in", out_root=f"{tmp_path}/out").collect()
    assert looked_up == [{"A b", "A c"}, {"A c", "A d"}]
    assert [(r.number_of_planets, r.previous_planets) for r in rows] == [(3, 2)]
