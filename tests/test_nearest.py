"""Nearest neighbours equal a comparison of all pairs, ties included."""

from __future__ import annotations

import random

import pytest

from skycatalog.operators.nearest import nearest_neighbours


@pytest.mark.parametrize("k, box_places", [(1, 1000), (5, 20), (7, 3)])
def test_neighbours_match_all_pairs(spark, k, box_places):
    draw = random.Random(k)
    points = [tuple(draw.gauss(0, 50) for _ in range(3)) for _ in range(80)]
    points += [tuple(draw.gauss(9, 0.1) for _ in range(3)) for _ in range(120)]  # a crowd
    points += [(float(i % 6), float(i // 6), 0.0) for i in range(36)]  # equal distances
    points += [(1.0, 1.0, 0.0)] * 15  # one place
    named = {f"p{draw.random():.9f}": p for p in points}
    rows = spark.createDataFrame([(n, *p) for n, p in named.items()], "name string, x double, y double, z double")
    got = {(r.name, r.rank): (r.neighbour, r.distance) for r in nearest_neighbours(rows, "name", k, box_places).collect()}
    want = {}
    for n, p in named.items():
        near = sorted((sum((a - b) * (a - b) for a, b in zip(p, q)) ** 0.5, m) for m, q in named.items() if m != n)
        want |= {(n, i): (m, pytest.approx(d)) for i, (d, m) in enumerate(near[:k], 1)}
    assert got == want


def test_few_points(spark):
    rows = spark.createDataFrame([("a", 0.0, 0.0, 0.0), ("b", 3.0, 4.0, 0.0)], "name string, x double, y double, z double")
    assert {tuple(r) for r in nearest_neighbours(rows, "name", 5).collect()} == {("a", 1, "b", 5.0), ("b", 1, "a", 5.0)}
    assert nearest_neighbours(rows.limit(1), "name", 5).count() == 0
    assert nearest_neighbours(rows.limit(0), "name", 5).count() == 0
