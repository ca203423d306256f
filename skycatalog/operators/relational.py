"""General relational operators used by the catalog jobs.

Every operator takes and returns DataFrames.  Most run no action; the
range-partitioned operators (`sequence_by`, `suffix_min`, `rank_within_groups`) do: they
write their range-partitioned rows once to the shared checkpoint folder.  Range
bounds come from sampling, and a sample of rows that arrive from a shuffle in no
fixed order can differ between two evaluations; the operators read the partition
id of each row twice, so it must be fixed once.  Keys and orderings are
arguments, so the same operator serves several tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skycatalog.session import checkpointed


class MissingColumnsError(ValueError):
    """An input lacks columns a job requires."""

    def __init__(self, source: str, missing: Sequence[str]):
        self.source = source
        self.missing = sorted(missing)
        super().__init__(f"{source} lacks required columns: {', '.join(self.missing)}")


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Required columns absent from the schema, sorted.  Runs no job."""
    have = set(df.columns)
    return sorted(c for c in required if c not in have)


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> DataFrame:
    """Return df, or raise MissingColumnsError naming what is missing."""
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(source, missing)
    return df


def column_or_null(df: DataFrame, name: str, dtype: T.DataType) -> Column:
    """The column cast to dtype, or a typed NULL when the input lacks it."""
    if name in df.columns:
        return F.col(name).cast(dtype)
    return F.lit(None).cast(dtype)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast; absent columns become NULL."""
    return df.select(*[column_or_null(df, f.name, f.dataType).alias(f.name) for f in schema.fields])


def null_nan(c: Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    return F.nanvl(c, F.lit(None).cast(T.DoubleType()))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Keep the first whole row per key, by `order` ascending, NULL values included.

    One `min_by` per column over a struct of the order columns: the order struct
    is never NULL and unique per row, so every column comes from the same first
    row.  Map-side partial aggregation collapses a hot key before the shuffle, no
    task holds a whole group, and columns that no later step reads are pruned from
    the aggregate and so from the scan.  Rows whose key is NULL form one group;
    callers drop NULL keys first when they must not be kept.
    """
    return _extreme_per_key(df, keys, order, columns, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Keep the last whole row per key, by `order` ascending (one `max_by` per column)."""
    return _extreme_per_key(df, keys, order, columns, F.max_by)


def _extreme_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     columns: Sequence[str] | None, pick) -> DataFrame:
    keys = list(keys)
    cols = [c for c in (columns or df.columns) if c not in keys]
    ordered = df.withColumn("_ord", F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]))
    return ordered.groupBy(*keys).agg(*[pick(F.col(c), F.col("_ord")).alias(c) for c in cols]).select(*keys, *cols)


def sequence_by(df: DataFrame, order: Sequence[str], out: str, partitions: int | None = None) -> DataFrame:
    """Number the rows 1, 2, 3 ... without gaps in `order` ascending (unique order keys).

    The rows are range-partitioned on the order, numbered inside each partition,
    and shifted by the row counts of the partitions before them.  The offsets table
    has one row per partition, so its size is bounded by the partition count, not
    by the data; no single task ever sees all rows.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = _range_partitioned(df, n, *order)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(out, (F.col("_off") + F.col("_local")).cast(T.IntegerType()))
            .drop("_pid", "_local", "_off"))


def suffix_min(df: DataFrame, key: str, order: Sequence[str], value: str, out: str,
               partitions: int | None = None) -> DataFrame:
    """For each row, the smallest `value` among the rows of its key at or after it in `order`.

    `order` sorts ascending with NULLs first.  The rows are range-partitioned on
    (key, order), so one key with a large share of the rows is spread over many
    partitions instead of one task.  Each partition takes a running minimum per key
    from its end; a boundary table with one row per (partition, key) pair, at most
    partitions + keys rows, then adds the minimum of the later partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordering = [F.asc_nulls_first(c) for c in order]
    ranged = _range_partitioned(df, n, F.col(key), *ordering)
    backwards = (Window.partitionBy("_pid", key).orderBy(*[F.desc_nulls_last(c) for c in order])
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_local_min", F.min(value).over(backwards))
    later = (Window.partitionBy(key).orderBy(F.desc("_pid"))
             .rowsBetween(Window.unboundedPreceding, -1))
    boundary = (local.groupBy("_pid", key).agg(F.min(value).alias("_part_min"))
                .withColumn("_later_min", F.min("_part_min").over(later))
                .select("_pid", key, "_later_min"))
    return (local.join(boundary, ["_pid", key], "left")
            .withColumn(out, F.least(F.col("_local_min"), F.col("_later_min")))
            .drop("_pid", "_local_min", "_later_min"))


def broadcast_within(df: DataFrame, max_bytes: int = 10 << 20) -> DataFrame:
    """df marked for broadcast if its cells measure at most max_bytes as text, else as it is."""
    row = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 8 for c in df.columns), F.lit(0))
    size = df.agg(F.sum(row)).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def number_by_first_appearance(df: DataFrame, name: str, order: Sequence[str],
                               id_col: str, name_out: str | None = None) -> DataFrame:
    """Dense ids from 1 for the distinct non-NULL values of `name`, by first row in `order`."""
    firsts = (df.where(F.col(name).isNotNull())
              .groupBy(name)
              .agg(*[F.min(F.struct(*[F.col(c) for c in order])).alias("_first")])
              .select(name, *[F.col(f"_first.{c}").alias(f"_f{i}") for i, c in enumerate(order)]))
    numbered = sequence_by(firsts, [f"_f{i}" for i in range(len(order))], id_col)
    return numbered.select(F.col(id_col), F.col(name).alias(name_out or name))


def insert_if_absent(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Rows of target unchanged, plus batch rows whose key target lacks (existing rows win)."""
    fresh = batch.join(target.select(key).distinct(), key, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def delete_keys(parent: DataFrame, key: str, deleted: DataFrame, deleted_col: str = "key") -> DataFrame:
    """Parent rows whose key is not among the deleted keys."""
    keys = deleted.select(F.col(deleted_col).alias(key)).where(F.col(key).isNotNull()).distinct()
    return parent.join(keys, key, "left_anti")


def set_null_where_deleted(child: DataFrame, fk: str, deleted: DataFrame,
                           deleted_col: str = "key") -> DataFrame:
    """Child rows with the foreign key set to NULL where it names a deleted parent."""
    keys = (deleted.select(F.col(deleted_col).alias("_deleted_key"))
            .where(F.col("_deleted_key").isNotNull()).distinct()
            .withColumn("_hit", F.lit(True)))
    joined = child.join(keys, child[fk] == keys["_deleted_key"], "left")
    return joined.select(*[
        (F.when(F.col("_hit"), F.lit(None).cast(child.schema[c].dataType)).otherwise(F.col(c)).alias(c)
         if c == fk else F.col(c))
        for c in child.columns])


def rank_within_groups(df: DataFrame, group: str, order: Sequence[Column], out: str,
                       partitions: int | None = None) -> DataFrame:
    """1-based position of each row in its group by `order`; NULL when the group key is NULL.

    The rows are range-partitioned on (group, order), so a group with a large share
    of the rows is spread over many partitions.  Each partition numbers its rows per
    group; a boundary table with one row per (partition, group) pair, at most
    partitions + groups rows, adds the rows of the same group in earlier partitions.
    Rows without a group key skip the numbering, so they never pile up in one task.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.where(F.col(group).isNotNull())
    ranged = _range_partitioned(keyed, n, F.col(group), *order)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", group).orderBy(*order)))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    boundary = (local.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"))
                .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
                .select("_pid", group, "_before"))
    ranked = (local.join(boundary, ["_pid", group], "left")
              .withColumn(out, (F.col("_local") + F.col("_before")).cast(T.IntegerType()))
              .drop("_pid", "_local", "_before"))
    loose = df.where(F.col(group).isNull()).withColumn(out, F.lit(None).cast(T.IntegerType()))
    return ranked.unionByName(loose)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The k first rows by `order`, numbered 1..k (a top-k report)."""
    w = Window.orderBy(*order)
    return df.orderBy(*order).limit(k).withColumn(rank_col, F.row_number().over(w).cast(T.IntegerType()))


def _range_partitioned(df: DataFrame, n: int, *order) -> DataFrame:
    """df range-partitioned on `order` with each row's partition id in `_pid`, written once."""
    return checkpointed(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))
