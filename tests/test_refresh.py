"""The full refresh publishes complete snapshots and keeps the old one on failure."""

from __future__ import annotations

import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from skycatalog import jobs
from skycatalog.plans.build import CatalogBuild, InvalidPlanetTypeError
from skycatalog.plans.refresh import run_full_refresh
from skycatalog.schemas import PLANET_TYPES
from skycatalog.sinks.snapshot import (
    latest_complete, list_versions, read_answers, read_cache_version, read_published)
from skycatalog.sources.tables import Sources, load_sources


def test_refresh_publishes_and_reruns_identically(spark, sample):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = load_sources(spark, sample)
    counts = {r.table_name: r.row_count for r in run_full_refresh(src, root).collect()}
    build = CatalogBuild(src)
    assert counts == {name: df.count() for name, df in build.tables().items()}
    first = read_published(spark, f"{root}/snapshots")
    first_rows = {k: sorted(map(tuple, v.collect())) for k, v in first.items()}
    cache_v1 = read_cache_version(spark, f"{root}/type_cache")
    run_full_refresh(src, root)
    second = read_published(spark, f"{root}/snapshots")
    assert {k: sorted(map(tuple, v.collect())) for k, v in second.items()} == first_rows
    assert len(list_versions(spark, f"{root}/snapshots")) == 2
    assert len(list_versions(spark, f"{root}/type_cache")) == 2
    assert cache_v1.count() > build.cache.count()


def test_second_run_relabels_nothing_cached(spark, sample):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = load_sources(spark, sample)
    run_full_refresh(src, root)
    cache = read_cache_version(spark, f"{root}/type_cache")
    rerun = CatalogBuild(Sources(**{**src.__dict__, "type_cache": cache}))
    misses = rerun.enrichment.where(~F.col("from_cache"))
    assert misses.where(F.col("status").isin(200, 404)).count() == 0


def test_invalid_type_keeps_previous_snapshot(spark, sample):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = load_sources(spark, sample)
    run_full_refresh(src, root)
    good = latest_complete(spark, f"{root}/snapshots")
    stored = CatalogBuild(src).planets.select("pl_name").first().pl_name
    answers = read_answers(spark, f"{root}/type_cache").count()

    def with_label(label: str) -> Sources:
        # A label delivered for a stored planet, made up for the test.
        line = spark.createDataFrame([(1 << 40, stored, label)], "row_no long, pl_name string, planet_type string")
        return replace(src, type_cache=src.type_cache.where(F.col("pl_name") != stored).unionByName(line))

    with pytest.raises(InvalidPlanetTypeError):
        run_full_refresh(with_label("hot Jupiter"), root)
    assert latest_complete(spark, f"{root}/snapshots") == good
    assert read_published(spark, f"{root}/snapshots")["planets"].count() > 0
    # Once the delivered label is right, the next run takes it, and no page answer is lost.
    for label in ("gas giant", "terrestrial"):
        run_full_refresh(with_label(label), root)
        planets = read_published(spark, f"{root}/snapshots")["planets"]
        assert planets.where(F.col("pl_name") == stored).first().planet_type == label
    assert abs(read_answers(spark, f"{root}/type_cache").count() - answers) <= 1


def test_a_repaired_cache_lets_the_refresh_pass(spark, sample, tmp_path):
    folder, out = tmp_path / "sources", str(tmp_path / "out")
    folder.mkdir()
    for table in os.listdir(sample):
        if table != "type_cache.parquet":
            os.symlink(os.path.join(sample, table), folder / table)
    stored = [r.pl_name for r in CatalogBuild(load_sources(spark, sample)).planets.orderBy("pl_name").limit(3).collect()]
    # Labels made up for the test: two that no refresh accepts and a name that no catalog row has.
    lines = [(0, stored[0], "hot Jupiter"), (1, stored[1], "SUPER EARTH"), (2, stored[2], "terrestrial"), (3, "Nowhere b", None)]
    spark.createDataFrame(lines, "row_no long, pl_name string, planet_type string").write.parquet(str(folder / "type_cache.parquet"))
    with pytest.raises(InvalidPlanetTypeError):
        jobs.run_full_refresh(spark, str(folder), out)
    repaired = {r.pl_name: (r.old_type, r.planet_type) for r in jobs.repair_type_cache(spark, str(folder), out).collect()}
    assert repaired[stored[0]][1] in PLANET_TYPES and repaired["Nowhere b"] == ("Unknown", "Unknown")
    assert (repaired[stored[1]], repaired[stored[2]]) == (("SUPER EARTH", "super Earth"), ("terrestrial", "terrestrial"))
    jobs.run_full_refresh(spark, str(folder), out)
    types = {r.pl_name: r.planet_type for r in read_published(spark, f"{out}/snapshots")["planets"].collect()}
    assert all(types[name] == repaired[name][1] for name in stored)


def test_a_second_labelling_run_reads_no_page_again(spark, sample, tmp_path):
    first = jobs.enrich_planet_types(spark, sample, str(tmp_path))
    again = jobs.enrich_planet_types(spark, sample, str(tmp_path))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    source = load_sources(spark, sample)
    # Without any page, the remembered answers still give every type.
    kept = CatalogBuild(replace(source, planet_pages=None), answers=read_answers(spark, str(tmp_path))).labels
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, first.collect()))


def test_empty_required_source_publishes_nothing(spark, sample):
    src = load_sources(spark, sample)
    empty = Sources(**{**src.__dict__, "planet_catalog": src.planet_catalog.limit(0)})
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert run_full_refresh(empty, root).count() == 0
    assert latest_complete(spark, f"{root}/snapshots") is None


def test_catalog_without_required_column_is_rejected(spark, sample):
    from skycatalog.operators.relational import MissingColumnsError

    src = load_sources(spark, sample)
    broken = Sources(**{**src.__dict__, "planet_catalog": src.planet_catalog.drop("hostname")})
    with pytest.raises(MissingColumnsError, match="hostname"):
        run_full_refresh(broken, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_cache_cells_survive_a_version(spark, tmp_path):
    from skycatalog.sinks.snapshot import read_cache_version, write_cache_version

    # Made-up names with outer spaces, quotes, line breaks and no text at all.
    rows = {("Foo b ", " terrestrial"), ('say "b"', "gas giant"), ("two\nlines", None), ("", "Unknown"), ("a,b", ""), ("\\", "x")}
    write_cache_version(spark.createDataFrame(list(rows), "pl_name string, planet_type string"), str(tmp_path))
    assert {(r.pl_name, r.planet_type) for r in read_cache_version(spark, str(tmp_path)).collect()} == rows
