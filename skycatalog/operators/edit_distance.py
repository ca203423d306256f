"""Pairs of texts within a few edits of each other, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT = 24  # characters; longer texts have too many ways to lose a few of them


def near_pairs(left: DataFrame, right: DataFrame, max_edits: int) -> DataFrame:
    """Columns left, right and edits for each pair at most max_edits insertions, deletions and replacements apart.

    Both tables hold distinct texts in a column `key`.  Two short texts that close become equal when each
    loses at most max_edits characters, so they meet on one of their shortened forms.  Of two long texts, one
    is cut into max_edits + 1 pieces; one piece at least stands unchanged in the other, moved by max_edits at
    most.  Pairs that meet are then measured.
    """
    size = F.length("key")
    forms = [side.where(size <= SHORT + max_edits).select("key", F.explode(_shortened(F.col("key"), max_edits)).alias("at"))
             for side in (left, right)]
    pieces = [_pieces_anywhere(left.where(size > SHORT), max_edits), _pieces(right.where(size > SHORT), max_edits)]
    # The texts that meet are joined on a hash of what they share, which is narrower than the forms.
    a, b = [x.select("key", F.xxhash64("at").alias("at")).unionByName(y.select("key", F.xxhash64("at", "size", "piece").alias("at")))
            for x, y in zip(forms, pieces)]
    met = a.withColumnRenamed("key", "left").join(b.withColumnRenamed("key", "right"), "at")
    edits = F.levenshtein("left", "right", max_edits)
    return (met.where(F.abs(F.length("left") - F.length("right")) <= max_edits)
            .select("left", "right", edits.alias("edits")).where("edits >= 0").distinct())


def _shortened(text: Column, most: int) -> Column:
    """All forms of a text with up to `most` characters left out."""
    def without_one(t: Column) -> Column:
        places = F.when(F.length(t) > 0, F.sequence(F.lit(1), F.length(t))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))

    forms = newest = F.array(text)
    for _ in range(most):
        newest = F.array_distinct(F.flatten(F.transform(newest, without_one)))
        forms = F.array_union(forms, newest)
    return forms


def _pieces(texts: DataFrame, most: int) -> DataFrame:
    """Each text in most + 1 pieces: its size, the piece's number and its characters."""
    cut = texts.select("key", F.length("key").alias("size"), F.explode(F.sequence(F.lit(0), F.lit(most))).alias("piece"))
    return _with_piece(cut, most, F.lit(0))


def _pieces_anywhere(texts: DataFrame, most: int) -> DataFrame:
    """What a near text's pieces can be, for each size it can have and each place they can have moved to."""
    def around(low: Column, high: Column) -> Column:
        return F.explode(F.sequence(low, high))

    size = F.length("key")
    cut = (texts.select("key", around(size - most, size + most).alias("size"))
           .select("*", around(F.lit(0), F.lit(most)).alias("piece")).select("*", around(F.lit(-most), F.lit(most)).alias("move")))
    return _with_piece(cut, most, F.col("move"))


def _with_piece(cut: DataFrame, most: int, move: Column) -> DataFrame:
    start, end = [F.expr(f"(piece + {i}) * size div {most + 1}").cast("int") for i in (0, 1)]
    return cut.where(start + move >= 0).select("key", "size", "piece", F.substring("key", start + move + 1, end - start).alias("at"))
