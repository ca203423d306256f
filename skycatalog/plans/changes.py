"""What changed between two versions of the catalog's tables or of its type cache."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycatalog.plans.details import with_lookup_names
from skycatalog.schemas import TABLE_KEYS

# A planet's ids are compared through the names they stand for, since every build numbers anew.
NAMES_OF_IDS = {"method_name": "method_id", "facility_name": "facility_id"}


def planet_type_transitions(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Names per (old_type, new_type) among those with different labels in the two caches."""
    both = earlier.select("pl_name", F.col("planet_type").alias("old_type")).join(
        later.select("pl_name", F.col("planet_type").alias("new_type")), "pl_name")
    return (both.where(F.col("old_type") != F.col("new_type"))
            .groupBy("old_type", "new_type").agg(F.count(F.lit(1)).alias("planets")))


def snapshot_diff(earlier: dict[str, DataFrame] | None, later: dict[str, DataFrame]) -> DataFrame:
    """Rows added, removed and changed per table, paired by primary key, with the changed columns.

    Without an earlier snapshot every row is added.
    """
    earlier = earlier or {name: df.limit(0) for name, df in later.items()}
    old, new = _by_names(earlier), _by_names(later)
    return reduce(DataFrame.unionByName, [_table_diff(name, key, old[name], new[name])
                                          for name, key in TABLE_KEYS.items()])


def _by_names(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    named = with_lookup_names(tables["planets"], tables["detection_methods"], tables["discovery_facilities"])
    return {**tables, "planets": named.drop("method_id", "facility_id")}


def _table_diff(table: str, key: str, old: DataFrame, new: DataFrame) -> DataFrame:
    values = [c for c in new.columns if c != key]
    a = old.select(F.col(key), F.struct(*values).alias("a"))
    b = new.select(F.col(key), F.struct(*values).alias("b"))
    differing = F.array_sort(F.array_compact(F.array(*[
        F.when(~_equal(F.col(f"a.{c}"), F.col(f"b.{c}"), dict(new.dtypes)[c]), F.lit(NAMES_OF_IDS.get(c, c) if table == "planets" else c))
        for c in values])))
    change = (F.when(F.col("a").isNull(), "added").when(F.col("b").isNull(), "removed")
              .when(F.size(differing) > 0, "changed"))
    return (a.join(b, key, "full").withColumn("change", change).where(F.col("change").isNotNull())
            .select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"), "change",
                    F.when(F.col("change") == "changed", differing).alias("changed_columns")))


def _equal(a: Column, b: Column, dtype: str) -> Column:
    """Equal values, NULL with NULL; floats within a relative 1e-6 or an absolute 1e-12."""
    if dtype not in ("float", "double"):
        return a.eqNullSafe(b)
    a, b = a.cast("double"), b.cast("double")
    close = F.abs(a - b) <= F.greatest(F.lit(1e-12), 1e-6 * F.greatest(F.abs(a), F.abs(b)))
    return a.eqNullSafe(b) | F.coalesce(close, F.lit(False))
