"""Near pairs equal a comparison of all pairs.  The names are made up for the tests."""

from __future__ import annotations

import random

import pytest

from skycatalog.operators.edit_distance import SHORT, near_pairs
from skycatalog.plans.merge import match_near_names


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _changed(draw: random.Random, text: str) -> str:
    for _ in range(draw.randrange(4)):
        i = draw.randrange(len(text) + 1)
        text = draw.choice([text[:i] + text[i + 1:], text[:i] + draw.choice("ab7é𝛼") + text[i:], text[:i] + "z" + text[i + 1:]])
    return text


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_pairs_match_all_pairs(spark, max_edits):
    draw = random.Random(max_edits)
    left = {"", "a", "ab", "abab" * 20} | {"".join(draw.choices("ab7𝛼", k=draw.choice([2, 5, 9, SHORT - 1, SHORT + 1, SHORT + 3, 60]))) for _ in range(90)}
    right = {_changed(draw, text) for text in left for _ in range(2)}
    tables = [spark.createDataFrame([(t,) for t in side], "key string") for side in (left, right)]
    got = [tuple(r) for r in near_pairs(*tables, max_edits).collect()]
    want = {(a, b, _edits(a, b)) for a in left for b in right if _edits(a, b) <= max_edits}
    assert len(got) == len(set(got)) and set(got) == want


def test_leftover_names_are_matched_by_their_keys(spark):
    catalog = spark.createDataFrame([("Ostrin-22 b",), ("OSTRIN 22 B",), ("Velmar c",), ("Quorl b",), (None,)], "pl_name string")
    supplement = spark.createDataFrame([("OSTRN 22b",), ("Ostrn-22 b",), ("velmar C",), ("Velmar d",), (None,)], "pl_name_local string")
    got = [tuple(r) for r in match_near_names(catalog, supplement).collect()]
    # "Velmar c" has a partner, so it is no leftover, though "Velmar d" is near.
    assert got == [("ostrin22b", "ostrn22b", 1, "OSTRIN 22 B", "OSTRN 22b")]
    assert match_near_names(catalog.limit(0), supplement).count() == 0
