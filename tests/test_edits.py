"""Curation edits against a plain sequential replay (edits and planets are made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from skycatalog.plans import edits
from tests.raw import EDITS_SCHEMA

PLANETS_SCHEMA = "pl_name string, star_name string, visualization_url string"


def t(day):
    return dt.datetime(2026, 1, day)


def sequential(planets: dict[str, str], feed: list[tuple]) -> dict[str, str]:
    """Brute force: apply distinct edits one at a time in (edited_at, edit_id) order."""
    seen = {}
    for e in feed:
        seen.setdefault(e[0], e)
    state = dict(planets)
    stars_gone = {e[4] for e in seen.values() if e[2] == "star" and e[3] == "delete"}
    for e in sorted(seen.values(), key=lambda e: (e[1], e[0])):
        _, _, target, op, name, new_name, _ = e
        if target != "planet" or name not in state:
            continue
        if op == "delete":
            del state[name]
        elif op == "rename" and new_name != name:
            if new_name in state:
                raise ValueError("collision")
            state[new_name] = state.pop(name)
    return {k: (None if v in stars_gone else v) for k, v in state.items()}


FEED = [
    (1, t(5), "planet", "rename", "A", "B2", ""),
    (2, t(3), "planet", "rename", "B2", "C", ""),      # earlier than edit 1: B2 does not exist yet
    (3, t(6), "planet", "rename", "B2", "D", ""),      # chain A -> B2 -> D
    (3, t(6), "planet", "rename", "B2", "D", ""),      # repeated delivery
    (4, t(2), "planet", "delete", "E", None, ""),
    (5, t(1), "planet", "rename", "E", "E2", ""),      # late arrival: rename happens before the delete
    (6, t(7), "planet", "rename", "Nobody", "X", ""),
    (7, t(8), "star", "delete", "S2", None, ""),
    (8, t(4), "planet", "rename", "F", "G", ""),
    (9, t(9), "planet", "delete", "G", None, ""),
]
PLANETS = {"A": "S1", "E": "S1", "F": "S2", "H": "S2"}


def planets_df(spark):
    return spark.createDataFrame([(k, v, f"url/{k}") for k, v in PLANETS.items()], PLANETS_SCHEMA)


def stars_df(spark):
    return spark.createDataFrame([("S1", "Y"), ("S2", "Y")], "star_name string, system_key string")


def test_edits_match_sequential_replay(spark):
    systems = spark.createDataFrame([("Y",)], "system_key string")
    after = edits.apply_catalog_edits(systems, stars_df(spark), planets_df(spark),
                                      spark.createDataFrame(FEED, EDITS_SCHEMA))
    got = {r.pl_name: r.star_name for r in after["planets"].collect()}
    assert got == sequential(PLANETS, FEED)
    urls = {r.pl_name: r.visualization_url for r in after["planets"].collect()}
    assert urls["D"].endswith("#/planet/D") and urls["H"] == "url/H"
    assert {r.star_name for r in after["stars"].collect()} == {"S1"}


def test_rename_onto_existing_name_fails(spark):
    feed = [(1, t(1), "planet", "rename", "A", "H", "")]
    with pytest.raises(PySparkException):
        edits.rename_planets(planets_df(spark), spark.createDataFrame(feed, EDITS_SCHEMA)).collect()
    with pytest.raises(ValueError):
        sequential(PLANETS, feed)


def _random_feed(rng, names, n):
    ops = ["rename", "rename", "rename", "delete", "other"]
    feed = []
    for i in range(n):
        op = rng.choice(ops)
        name = rng.choice(names)
        new_name = rng.choice(names + [None]) if op == "rename" else None
        feed.append((i, t(1 + rng.randrange(5)), "planet", op, name, new_name, ""))
    return feed


def _sequential_or_error(planets, feed):
    try:
        return sequential(planets, [e for e in feed if not (e[3] == "rename" and e[5] is None)])
    except ValueError:
        return "error"


@pytest.mark.parametrize("seed", range(8))
def test_random_feeds_match_sequential_replay(spark, seed):
    """Random rename and delete feeds over a few names (made up): same planets, or both fail."""
    import random

    rng = random.Random(seed)
    names = ["A", "B", "C", "D", "E", "F", "G"]
    planets = {n: "S1" for n in rng.sample(names, 3)}
    feed = _random_feed(rng, names, 25)
    df = spark.createDataFrame([(k, v, f"url/{k}") for k, v in planets.items()], PLANETS_SCHEMA)
    systems = spark.createDataFrame([("Y",)], "system_key string")
    stars = spark.createDataFrame([("S1", "Y")], "star_name string, system_key string")
    expected = _sequential_or_error(planets, feed)
    after = edits.apply_catalog_edits(systems, stars, df, spark.createDataFrame(feed, EDITS_SCHEMA))["planets"]
    if expected == "error":
        with pytest.raises(PySparkException):
            after.collect()
    else:
        assert {r.pl_name: r.star_name for r in after.collect()} == expected


def test_delete_systems_keeps_planets(spark):
    systems = spark.createDataFrame([("Y",), ("Z",)], "system_key string")
    feed = spark.createDataFrame([(1, t(1), "system", "delete", "Y", None, "")], EDITS_SCHEMA)
    after = edits.delete_systems_set_null(systems, stars_df(spark), feed)
    assert {r.system_key for r in after["systems"].collect()} == {"Z"}
    assert {r.system_key for r in after["stars"].collect()} == {None}


def test_insert_if_absent_keeps_existing_rows(spark):
    existing = spark.createDataFrame([("A", "S1", "old")], PLANETS_SCHEMA)
    batch = spark.createDataFrame([("A", "S9", "new"), ("B", "S1", "new")], PLANETS_SCHEMA)
    got = {r.pl_name: r.visualization_url for r in edits.insert_new_planets(existing, batch).collect()}
    assert got == {"A": "old", "B": "new"}


def test_busy_name_matches_sequential_replay(spark):
    """One planet renamed back and forth 301 times, ending as B and then Z (made up), among quiet edits."""
    feed = []
    for i in range(301):
        old, new = ("A", "B") if i % 2 == 0 else ("B", "A")
        feed.append((i, dt.datetime(2026, 1, 1) + dt.timedelta(minutes=i), "planet", "rename", old, new, ""))
    feed.append((1000, t(20), "planet", "rename", "E", "E3", ""))
    feed.append((1001, t(21), "planet", "delete", "F", None, ""))
    feed.append((1002, t(22), "planet", "rename", "B", "Z", ""))
    systems = spark.createDataFrame([("Y",)], "system_key string")
    after = edits.apply_catalog_edits(systems, stars_df(spark), planets_df(spark),
                                      spark.createDataFrame(feed, EDITS_SCHEMA))["planets"]
    assert {r.pl_name: r.star_name for r in after.collect()} == sequential(PLANETS, feed)


def test_published_tables_are_edited_like_their_sources(spark, sample, tmp_path):
    import os
    import shutil

    from skycatalog import jobs

    jobs.run_full_refresh(spark, sample, out_root=str(tmp_path))
    shutil.copyfile(os.path.join(sample, "catalog_edits.parquet"), tmp_path / "catalog_edits.parquet")
    for job in (jobs.apply_catalog_edits, jobs.delete_stars_set_null, jobs.delete_systems_set_null, jobs.rename_planets):
        published, built = (sorted(map(str, job(spark, folder).collect())) for folder in (str(tmp_path), sample))
        assert published == built, job


def _replay(planets, stars, systems, feed):
    """Outcome and detached rows of each edit, one at a time; changes the three tables."""
    log = {}
    for i, _, target, op, name, new_name, _ in sorted({e[0]: e for e in feed}.values(), key=lambda e: (e[1], e[0])):
        table = {"planet": planets, "star": stars, "system": systems}.get(target)
        detached = 0
        if table is None or (op != "delete" and (target, op) != ("planet", "rename")):
            outcome = "rejected"
        elif name not in table:
            outcome = "no row"
        elif op == "rename" and (new_name is None or (new_name != name and new_name in planets)):
            outcome = "rejected"
        else:
            outcome = "applied"
            row = table.pop(name)
            if op == "rename":
                planets[new_name] = row
            elif target != "planet":
                children = planets if target == "star" else stars
                for child in [c for c, parent in children.items() if parent == name]:
                    children[child], detached = None, detached + 1
        log[i] = (outcome, detached)
    return log


@pytest.mark.parametrize("seed", range(3))
def test_log_matches_sequential_replay(spark, seed):
    """Random feeds (made up) with deletes, collisions, unknown operations and renames to nothing."""
    import random

    rng = random.Random(seed)
    planets = {n: rng.choice(["S1", "S2", None]) for n in "ABCDE"}
    stars, systems = {"S1": "Y", "S2": "Y", "S3": "Z"}, {"Y": 0, "Z": 0}
    feed = _random_feed(rng, list("ABCDEFGH"), 40)
    feed += [(100 + i, t(1 + rng.randrange(5)), target, rng.choice(["delete", "delete", "rename"]), name, "N", "")
             for i, (target, name) in enumerate([("star", "S1"), ("star", "S1"), ("star", "S2"), ("system", "Y"), ("system", "Q"), ("moon", "A")])]
    tables = [spark.createDataFrame(rows, schema) for rows, schema in (
        ([(k,) for k in systems], "system_key string"), (list(stars.items()), "star_name string, system_key string"),
        ([(k, v, "") for k, v in planets.items()], PLANETS_SCHEMA))]
    after, log = edits.apply_edits_with_log(*tables, spark.createDataFrame(feed + feed[:5], EDITS_SCHEMA))
    expected = _replay(planets, stars, systems, feed)
    assert {r.edit_id: (r.outcome, r.detached) for r in log.collect()} == expected
    assert {r.pl_name: r.star_name for r in after["planets"].collect()} == planets
    assert {r.star_name: r.system_key for r in after["stars"].collect()} == stars


def test_published_tables_are_edited_and_logged(spark, sample, tmp_path):
    from skycatalog import jobs
    from skycatalog.sinks.snapshot import list_versions, read_published

    log = jobs.edit_published_tables(spark, sample, str(tmp_path)).collect()
    assert len({r.edit_id for r in log}) == len(log) and {r.outcome for r in log} <= {"applied", "no row", "rejected"}
    assert len(list_versions(spark, f"{tmp_path}/snapshots")) == 2
    if all(r.outcome != "rejected" for r in log):
        edited = read_published(spark, f"{tmp_path}/snapshots")["planets"]
        assert sorted(map(str, edited.collect())) == sorted(map(str, jobs.apply_catalog_edits(spark, sample).collect()))
