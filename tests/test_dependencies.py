"""Dependencies between columns against a plain count (rows are made up)."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from skycatalog.operators.dependencies import _possible, column_dependencies


def _plain(rows: list[dict]) -> set[tuple]:
    names, found = sorted(rows[0]), {}
    for d in [(c,) for c in names] + list(combinations(names, 2)):
        whole = [r for r in rows if all(r[c] is not None for c in d)]
        sizes = Counter(tuple(r[c] for c in d) for r in whole)
        if 2 * sum(n for n in sizes.values() if n > 1) < len(whole):
            continue
        for a in set(names) - set(d):
            groups = defaultdict(Counter)
            for r in whole:
                if r[a] is not None:
                    groups[tuple(r[c] for c in d)][r[a]] += 1
            n = sum(sum(g.values()) for g in groups.values())
            bad = n - sum(max(g.values()) for g in groups.values())
            if n and bad <= 0.05 * n and not (len(d) == 2 and any(((c,), a) in found for c in d)):
                found[d, a] = (n, bad)
    return {(d[0], d[1] if len(d) > 1 else None, a, *counts) for (d, a), counts in found.items()}


def test_dependencies_equal_a_plain_count(spark):
    draw = random.Random(4)
    rows = []
    for i in range(400):
        city, year = draw.randrange(20), draw.randrange(10)
        rows.append({"number": i, "city": f"c{city}", "country": f"l{city % 6}" if draw.random() > 0.02 else "wrong", "year": year,
                     "rate": float(city * year % 17) if draw.random() > 0.1 else None, "size": draw.choice([None, 1.5, 2.5]), "nothing": None})
    table = spark.createDataFrame([tuple(r.values()) for r in rows],
                                  "number long, city string, country string, year int, rate double, size double, nothing string")
    expected = _plain(rows)
    assert {tuple(r) for r in column_dependencies(table).collect()} == expected
    assert {r[:3] for r in expected} >= {("city", None, "country"), ("city", "year", "rate")}
    assert column_dependencies(table.limit(0)).count() == 0


def test_unrelated_columns_are_ruled_out_before_their_values_are_counted(spark):
    """The values of unrelated columns are as many as the rows, so counting them for every determinant fills the disk."""
    draw = random.Random(5)
    rows = [(i // 4, f"n{i // 4}" if i % 100 else "wrong", draw.random(), i % 7) for i in range(4000)]
    table = spark.createDataFrame(rows, "host long, name string, size double, weekday int")
    cells = table.select(*[F.xxhash64(c).alias(c) for c in table.columns])
    assert _possible(cells, [("host",), ("weekday",), ("host", "weekday")]) == {
        ("host",): ["name"], ("weekday",): [], ("host", "weekday"): ["name", "size"]}
