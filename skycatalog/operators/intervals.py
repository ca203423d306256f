"""Tables with periods of validity: rows that hold from one time until before another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_periods(rows: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Joins periods [start, end) of a key that touch and have equal values, NULL being equal to NULL.

    The periods of one key must not overlap.
    """
    values = F.struct(*[c for c in rows.columns if c not in (key, start, end)])
    in_order = Window.partitionBy(key).orderBy(start)
    goes_on = F.lag(end).over(in_order).eqNullSafe(F.col(start)) & F.lag(values).over(in_order).eqNullSafe(values)
    numbered = (rows.withColumn("_new", F.when(goes_on, 0).otherwise(1))
                .withColumn("_run", F.sum("_new").over(in_order)))
    firsts = [F.min_by(c, start).alias(c) for c in rows.columns if c not in (key, start, end)]
    return (numbered.groupBy(key, "_run").agg(F.min(start).alias(start), F.max(end).alias(end), *firsts)
            .select(*rows.columns))


def first_so_far(rows: DataFrame, key: str, arrival: str, order: Sequence[str], start: str, end: str) -> DataFrame:
    """For each key, the first row in `order` among those that have arrived, with the period in which it is that.

    Adds start (the row's arrival) and end (the arrival that replaced it, or NULL).  Only the first row of
    each arrival can ever be current, so the others are dropped before any row is compared with later ones.
    """
    place = F.struct(*order)
    columns = [c for c in rows.columns if c not in (key, arrival)]
    firsts = rows.groupBy(key, arrival).agg(F.min(place).alias("_place"), *[F.min_by(c, place).alias(c) for c in columns])
    by_arrival = Window.partitionBy(key).orderBy(arrival)
    before = F.min("_place").over(by_arrival.rowsBetween(Window.unboundedPreceding, -1))
    current = firsts.withColumn("_before", before).where("_before is null or _place < _before")
    return (current.withColumn(start, F.col(arrival)).withColumn(end, F.lead(arrival).over(by_arrival))
            .drop("_place", "_before", arrival))


def valid_at(rows: DataFrame, start: str, end: str, at: Column) -> DataFrame:
    """The rows that hold at a time."""
    return rows.where((F.col(start) <= at) & (F.col(end).isNull() | (F.col(end) > at)))
