"""Order, matching and labelling rules of the load, on small made-up sources."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skycatalog.plans import details, enrich
from skycatalog.plans.build import CatalogBuild
from tests.raw import page, planet, sources, star, supp


def rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_system_takes_first_merged_row_even_without_match(spark):
    src = sources(spark, [planet(1, "H", "H b"), planet(2, "H", "H c")], [supp(7, "H c", distance="42")],
                  [star("H", "H")])
    systems = rows(CatalogBuild(src).systems, "system_key")
    assert systems["H"]["distance_pc"] is None


def test_name_key_matches_spelling_variants_and_fans_out(spark):
    cat = [planet(1, "K", "Kepler-22 b"), planet(2, "K", "Other b")]
    sup = [supp(5, "KEPLER 22-B", esi="0.1"), supp(3, "kepler 22 b", esi="0.2")]
    b = CatalogBuild(sources(spark, cat, sup, [star("K", "K")]))
    merged = b.merged.where(F.col("row_no") == 1).orderBy("supp_row_no").collect()
    assert [r.supp_row_no for r in merged] == [3, 5]
    assert rows(b.planets, "pl_name")["Kepler-22 b"]["esi"] == pytest.approx(0.2, rel=1e-6)


def test_null_names_never_match(spark):
    b = CatalogBuild(sources(spark, [planet(1, "K", None)], [supp(1, "NULL")], [star("K", "K")]))
    assert b.merged.first().supp_row_no is None
    assert b.planets.count() == 0


def test_component_star_without_parent_system_is_dropped(spark):
    cat = [planet(1, "X A", "X A b")]
    src = sources(spark, cat, [supp(1, "X A b")], [star("X A", "X")])
    b = CatalogBuild(src)
    assert b.stars.count() == 0 and b.planets.count() == 0
    assert rows(b.systems, "system_key").keys() == {"X A"}


def test_duplicate_star_keeps_first_known_system(spark):
    cat = [planet(1, "S", "S b"), planet(2, "T", "T b")]
    stellar = [star("S", "Q"), star("S", "S")]
    assert rows(CatalogBuild(sources(spark, cat, [], stellar)).stars, "star_name")["S"]["system_key"] == "S"


def test_duplicate_planet_with_unknown_first_star_is_dropped(spark):
    cat = [planet(1, "Nowhere", "P b"), planet(2, "S", "P b")]
    b = CatalogBuild(sources(spark, cat, [], [star("S", "S")]))
    assert b.planets.count() == 0


def test_method_of_dropped_planet_keeps_id_and_zero_count(spark):
    cat = [planet(1, "S", "S b"), planet(2, "Orphan", "O b")]
    sup = [supp(1, "S b", method="Transit"), supp(2, "O b", method="Imaging")]
    b = CatalogBuild(sources(spark, cat, sup, [star("S", "S"), star("Orphan", "Elsewhere")]))
    counts = rows(details.planet_counts(b.named_planets, b.detection_methods, "method_id", "method_name"),
                  "method_name")
    assert counts["Imaging"]["planet_count"] == 0 and counts["Imaging"]["method_id"] == 2


def test_planet_order_nulls_last_and_null_star(spark):
    planets = spark.createDataFrame(
        [("a", "S", 0.5), ("b", "S", None), ("c", "S", 0.1), ("d", None, 0.2)],
        "pl_name string, star_name string, orbit_semi_major_axis_au float")
    got = {r.pl_name: r.planet_order_in_system for r in details.planet_order_in_star(planets).collect()}
    assert got == {"a": 2, "b": 3, "c": 1, "d": None}


def test_cache_wins_and_only_answered_pages_are_cached(spark):
    cat = [planet(i, "S", n) for i, n in enumerate(["A b", "B b", "C b", "D b", "E b", "F b"])]
    cache = [(1, "A b", "gas giant"), (2, "B b", None), (3, "B b", "terrestrial"), (4, "Z z", "hot Jupiter")]
    pages = [page("A b", "a terrestrial world"), page("C b", "a gas giant, not Neptune-like"),
             page("D b", "", status=404), page("E b", "", status=500)]
    b = CatalogBuild(sources(spark, cat, [], [star("S", "S")], cache, pages))
    labels = rows(b.labels, "pl_name")
    assert labels["A b"] == {"pl_name": "A b", "planet_type": "gas giant", "from_cache": True}
    assert labels["B b"]["planet_type"] == "terrestrial"
    assert labels["C b"]["planet_type"] == "Neptune-like" and not labels["C b"]["from_cache"]
    assert {labels[n]["planet_type"] for n in ["D b", "E b", "F b"]} == {"Unknown"}
    cache_next = rows(enrich.write_type_cache_rows(b.cache, b.enrichment), "pl_name")
    assert set(cache_next) == {"A b", "B b", "Z z", "C b", "D b"}
    assert cache_next["Z z"]["planet_type"] == "hot Jupiter"


def test_warm_cache_has_no_misses(spark):
    cat = [planet(1, "S", "A b"), planet(2, "S", "B b")]
    cache = [(1, "A b", "terrestrial"), (2, "B b", "Unknown")]
    b = CatalogBuild(sources(spark, cat, [], [star("S", "S")], cache, []))
    assert enrich.fetch_worklist(b.catalog, b.cache).count() == 0
    assert b.labels.where(~F.col("from_cache")).count() == 0


def test_latest_fetch_decides(spark):
    import datetime as dt

    pages = [page("A b", "a terrestrial world", at=dt.datetime(2021, 1, 1)),
             page("A b", "", status=503, at=dt.datetime(2022, 1, 1)),
             page("B b", "", status=500, at=dt.datetime(2021, 1, 1)),
             page("B b", "a super Earth", at=dt.datetime(2022, 1, 1))]
    judged = rows(enrich.classify_pages(spark.createDataFrame(pages, "url string, status int, html string, "
                                                              "fetched_at timestamp")), "url")
    assert [(v["status"], v["planet_type"]) for v in sorted(judged.values(), key=lambda v: v["url"])] == [
        (503, "Unknown"), (200, "super Earth")]


def test_results_do_not_depend_on_partitioning(spark, sample):
    from skycatalog.sources.tables import load_sources

    base = CatalogBuild(load_sources(spark, sample)).planets
    src = load_sources(spark, sample)
    shuffled = CatalogBuild(type(src)(**{k: (v.repartition(7) if v is not None else None)
                                         for k, v in src.__dict__.items()})).planets
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, shuffled.collect()))
