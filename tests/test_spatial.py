"""Neighbour counts equal a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from skycatalog.operators.spatial import neighbour_counts
from skycatalog.plans.neighbourhood import star_neighbourhood_counts


def _scattered():
    draw = random.Random(5)
    wide = [tuple(draw.uniform(-40, 40) for _ in range(3)) for _ in range(150)]
    crowd = [tuple(draw.gauss(7, 2) for _ in range(3)) for _ in range(250)]
    return wide + crowd + crowd[:20] + [(1.0, 2.0, 3.0)] * 30


@pytest.mark.parametrize("radius, max_pairs", [(10.0, 10_000), (3.0, 20), (0.0, 10)])
def test_counts_match_all_pairs(spark, radius, max_pairs):
    points = _scattered()
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id int, x double, y double, z double")
    got = {r.id: r.neighbours for r in neighbour_counts(rows, radius, max_pairs=max_pairs).collect()}
    assert got == {i: sum(sum((a - b) ** 2 for a, b in zip(p, q)) ** 0.5 <= radius for q in points) - 1
                   for i, p in enumerate(points)}


def test_systems_without_a_place_have_no_count(spark):
    systems = spark.createDataFrame([("A", 3.0), ("B", 3.0), ("C", 3.0), ("D", None), ("E", 3.0), ("F", 0.0)],
                                    "system_key string, distance_pc float")
    # A and B lie on both sides of right ascension 0; C has no direction and E no row.
    where = spark.createDataFrame([("A", 359.9, 0.0), ("B", 0.1, 0.0), ("C", float("nan"), 1.0), ("D", 0.0, 0.0),
                                   ("F", 0.0, 0.0)], "hostname string, ra double, dec double")
    got = {r.system_key: r.neighbours for r in star_neighbourhood_counts(systems, where, 1.0).collect()}
    assert got == {"A": 1, "B": 1, "C": None, "D": None, "E": None, "F": None}
    assert star_neighbourhood_counts(systems.limit(0), where).count() == 0
