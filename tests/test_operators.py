"""General operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import random

from skycatalog.operators.graph import chain_ends
from skycatalog.operators.relational import suffix_min


def test_suffix_min_spreads_a_hot_key(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        key = "hot" if i % 5 else rng.choice(["a", "b", None])
        t = None if rng.random() < 0.05 else rng.randrange(1000)
        value = None if rng.random() < 0.3 else rng.randrange(10_000)
        rows.append((i, key, t, value))
    df = spark.createDataFrame(rows, "id int, k string, t int, v int")
    got = {r.id: r.m for r in suffix_min(df, "k", ["t", "id"], "v", "m", partitions=6).collect()}

    def sort_key(r):
        return (r[2] is not None, r[2] if r[2] is not None else 0, r[0])

    expected = {}
    for r in rows:
        later = [o[3] for o in rows if o[1] == r[1] and sort_key(o) >= sort_key(r) and o[3] is not None]
        expected[r[0]] = min(later) if later else None
    assert got == expected


def test_chain_ends_on_a_long_chain_and_a_forest(spark):
    # One chain 0 -> 1 -> ... -> 99, plus 200 -> 201 and 202 -> 201 merging, and a lone node 300.
    links = [(i, i + 1 if i < 99 else None) for i in range(100)] + [(200, 201), (201, None), (202, 201), (300, None)]
    df = spark.createDataFrame(links, "id bigint, nxt bigint")
    got = {r.id: r.end for r in chain_ends(df).collect()}
    assert all(got[i] == 99 for i in range(100))
    assert got[200] == got[202] == got[201] == 201 and got[300] == 300


def test_rank_within_groups_spreads_a_hot_group(spark):
    from pyspark.sql import functions as F

    from skycatalog.operators.relational import rank_within_groups

    rng = random.Random(11)
    rows = []
    for i in range(300):
        group = "hot" if i % 4 else rng.choice(["a", "b", None])
        axis = None if rng.random() < 0.1 else float(rng.randrange(50))
        rows.append((f"p{i:03d}", group, axis))
    df = spark.createDataFrame(rows, "name string, g string, axis double")
    got = {r.name: r.rank for r in rank_within_groups(
        df, "g", [F.asc_nulls_last("axis"), F.asc("name")], "rank", partitions=5).collect()}

    def order(r):
        return (r[2] is None, r[2] or 0.0, r[0])

    expected = {}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=order)
        for pos, r in enumerate(members, 1):
            expected[r[0]] = None if g is None else pos
    assert got == expected


def test_follow_links_on_chains_and_cycles(spark):
    from skycatalog.operators.graph import follow_links

    links = {f"c{i}": f"c{i + 1}" for i in range(300)} | {"a": "b", "b": "c", "c": "b", "self": "a"}
    names = [*links, "c300", "alone"]
    expected = {}
    for start in names:
        path = [start]
        while path[-1] in links and links[path[-1]] not in path:
            path.append(links[path[-1]])
        expected[start] = (path[-1], len(path) - 1, path[-1] in links)
    got = follow_links(spark.createDataFrame([(n,) for n in names], "start string"),
                       spark.createDataFrame(list(links.items()), "src string, dst string"))
    assert {r.start: (r["last"], r.depth, r.cycle) for r in got.collect()} == expected


def test_chain_ends_refuse_a_cycle(spark):
    import pytest

    with pytest.raises(ValueError, match="cycle"):
        chain_ends(spark.createDataFrame([(1, 2), (2, 3), (3, 1), (4, 1)], "id bigint, nxt bigint"))
