"""Helpers shared by the text operators: white space, size-checked broadcasts, running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skycatalog.session import checkpointed

SPACES = r"[\x20\x09-\x0D]+"

# Largest table, in bytes of its rows as JSON, that is sent whole to every executor.
BROADCAST_BYTES = 8 << 20


def text_or_empty(column: str = "text") -> Column:
    """The text column, a NULL text counting as an empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def broadcast_if_below(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast when the measured size of the rows is within the bound.

    A larger table comes back as it is and the planner joins it by shuffle.
    """
    size = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))).cast("long"))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def running_totals(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Adds `before` (sum of `value` over the group's earlier rows) and `row` (position from 0).

    The rows are range-partitioned on (group, order), so a group with most of the rows is spread
    over many partitions.  Each partition sums its own rows; the totals of the partitions before it,
    one row per partition and group, are added on top.  Group columns must not be NULL.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample, so the partition of each row is written down once.
    ranged = checkpointed(df.repartitionByRange(n, *group, *order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_part", *group).agg(F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_count"))
    offsets = totals.select("_part", *group,
                            F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_off"),
                            F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_count_off"))
    inside = Window.partitionBy("_part", *group).orderBy(*order)
    up_to = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranged.withColumn("_local", F.sum(value).over(up_to) - F.col(value))
            .withColumn("_place", F.row_number().over(inside) - 1)
            .join(offsets, ["_part", *group])
            .withColumn("before", F.col("_local") + F.col("_sum_off"))
            .withColumn("row", F.col("_place") + F.col("_count_off"))
            .drop("_part", "_local", "_place", "_sum_off", "_count_off"))


def join_counted(rows: DataFrame, table: DataFrame, key: str, count: str, total: int, share: float = 0.001) -> DataFrame:
    """rows joined to a table that has one row per key and tells, in `count`, how many rows have it.

    Keys with more than `share` of the `total` rows, which 1 / share keys at most can have, are joined by
    broadcast, and all others by shuffle.  So a key with a third of all rows never fills one task.
    """
    hot = F.broadcast(table.where(F.col(count) > total * share))
    rest = rows.join(hot.select(key), key, "left_anti").join(table.where(F.col(count) <= total * share), key)
    return rows.join(hot, key).unionByName(rest)
