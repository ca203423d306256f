"""Quality reports on small inputs whose answers are worked out by hand."""

from __future__ import annotations

import pytest

from skycatalog.plans import details, enrich, merge, quality
from skycatalog.plans.build import CatalogBuild
from tests import fixture
from tests.raw import page, planet, sources, star, supp


@pytest.fixture(scope="module")
def build(spark):
    catalog = [planet(1, "S", "S b", axis=2.0), planet(2, "S", "S-b", axis=0.5), planet(3, "S", "S c", axis=None),
               planet(4, "Nowhere", "N b"), planet(5, "S", None)]
    return CatalogBuild(sources(
        spark, catalog, [supp(1, "S B"), supp(2, "Other b")], [star("S", "S"), star("T", "T")],
        cache=[(1, "S b", "terrestrial"), (2, "S c", "gas giant")], pages=[page("S b", "super Earth"), page("S c", "gas giant")]))


def test_name_keys_are_compared_between_the_sources(build):
    only = {(r.side, r.name_key): r.rows for r in merge.supplement_match_report(build.catalog, build.supplement).collect()}
    assert only == {("catalog_only", "sc"): 1, ("catalog_only", "nb"): 1, ("supplement_only", "otherb"): 1}
    assert [tuple(r) for r in merge.name_key_collisions(build.catalog).collect()] == [("sb", ["S b", "S-b"], 2)]


def test_cached_types_are_held_against_pages(build):
    assert [tuple(r) for r in enrich.cache_page_conflicts(build.cache, build.pages).collect()] == [
        ("S b", "terrestrial", "super Earth")]


def test_metrics_count_each_step(build):
    found = {r.metric: r.value for r in quality.load_metrics(build).collect()}
    assert found == {
        "catalog_rows": 5, "supplement_rows": 2, "star_groups": 2, "merged_rows": 5, "distinct_names": 4, "cache_misses": 2,
        "new_known_types": found["new_known_types"], "rows_known_type": 2 + found["new_known_types"], "methods": 1,
        "facilities": 1, "systems": 2, "stars": 1, "planets": 3, "stars_dropped_unknown_system": 1,
        "planets_dropped_unknown_star": 1}


def test_sources_report_what_they_lack(build):
    broken = CatalogBuild(build.sources).sources
    rows = {r.source: r for r in quality.source_status(
        type(broken)(broken.planet_catalog.drop("hostname"), broken.stellar_hosts.limit(0))).collect()}
    assert (rows["planet_catalog"].status, rows["planet_catalog"].missing_columns) == ("invalid", ["hostname"])
    assert rows["stellar_hosts"].status == "empty" and rows["type_cache"].status == "invalid"


def test_one_planet_is_placed_among_its_neighbours(build):
    place = {name: [r.planet_order_in_system for r in details.lookup_planet(
        build.typed_planets, build.stars, build.systems, name).collect()] for name in ("S b", "S c", "N b")}
    assert place == {"S b": [2], "S c": [3], "N b": []}


def test_broken_keys_are_listed(spark):
    t = fixture.load(spark)
    broken = {**t, "planets": t["planets"].unionByName(t["planets"].where("pl_name = 'Quorl b'")),
              "stars": t["stars"].where("star_name <> 'Quorl'"), "systems": t["systems"].where("system_key <> 'Velmar A'")}
    found = {(r.table_name, r.rule, r.value, r.occurrences) for r in quality.audit_table_keys(broken).collect()}
    assert found == {("planets", "duplicate", "Quorl b", 2), ("planets", "missing_parent", "Quorl", 2),
                     ("stars", "missing_parent", "Velmar A", 2)}
