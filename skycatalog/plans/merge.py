"""Merging catalog rows with supplement rows on a normalised planet name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skycatalog.functions.names import name_key
from skycatalog.operators.edit_distance import near_pairs
from skycatalog.schemas import CATALOG_SCHEMA, SUPPLEMENT_NUMBER_COLUMNS, SUPPLEMENT_TEXT_COLUMNS
from skycatalog.session import checkpointed

SUPPLEMENT_FIELDS = [
    "esi", "detection_method_name", "facility_name", "constellation_en", "distance_pc",
    "hz_conservative_inner_au", "hz_conservative_outer_au",
    "hz_optimistic_inner_au", "hz_optimistic_outer_au",
]
MERGED_COLUMNS = (["row_no", "supp_row_no"] + [f.name for f in CATALOG_SCHEMA.fields if f.name != "row_no"]
                  + SUPPLEMENT_FIELDS)
# The merge order: 'first row' everywhere downstream means first in this order.
MERGE_ORDER = ("row_no", "supp_row_no")


def merge_planet_sources(catalog: DataFrame, supplement: DataFrame) -> DataFrame:
    """Left-join catalog rows to every supplement row with an equal name key.

    Duplicate supplement keys fan out.  Catalog rows without a name (NULL key)
    cannot match, so they skip the join instead of all hashing to one reducer;
    supplement rows without a name are dropped before the shuffle.
    """
    keyed = catalog.withColumn("_key", name_key(F.col("pl_name")))
    supp_types = {c: T.StringType() for c in SUPPLEMENT_TEXT_COLUMNS.values()}
    supp_types.update({c: T.DoubleType() for c in SUPPLEMENT_NUMBER_COLUMNS.values()})
    right = (supplement
             .select(name_key(F.col("pl_name_local")).alias("_key"),
                     F.col("row_no").alias("supp_row_no"), *SUPPLEMENT_FIELDS)
             .where(F.col("_key").isNotNull()))
    matched = keyed.where(F.col("_key").isNotNull()).join(right, "_key", "left")
    unnamed = keyed.where(F.col("_key").isNull()).select(
        *keyed.columns,
        F.lit(None).cast(T.LongType()).alias("supp_row_no"),
        *[F.lit(None).cast(supp_types[c]).alias(c) for c in SUPPLEMENT_FIELDS])
    return matched.unionByName(unnamed).select(*MERGED_COLUMNS)


def supplement_fanout(merged: DataFrame) -> DataFrame:
    """Catalog rows matching two or more supplement rows, with the first match."""
    return (merged.where(F.col("supp_row_no").isNotNull())
            .groupBy("row_no")
            .agg(F.first("pl_name").alias("pl_name"), F.count(F.lit(1)).alias("matches"),
                 F.min("supp_row_no").alias("first_supp_row_no"))
            .where(F.col("matches") >= 2)
            .select("row_no", "pl_name", "matches", "first_supp_row_no"))


def name_key_collisions(catalog: DataFrame) -> DataFrame:
    """Name keys shared by two or more distinct raw catalog names."""
    named = catalog.where(F.col("pl_name").isNotNull()).withColumn("name_key", name_key(F.col("pl_name")))
    per_name = named.groupBy("name_key", "pl_name").agg(F.count(F.lit(1)).alias("_rows"))
    return (per_name.groupBy("name_key")
            .agg(F.sort_array(F.collect_list("pl_name")).alias("names"), F.sum("_rows").alias("rows"),
                 F.count(F.lit(1)).alias("_distinct"))
            .where(F.col("_distinct") >= 2)
            .select("name_key", "names", F.col("rows").cast(T.LongType()).alias("rows")))


def supplement_match_report(catalog: DataFrame, supplement: DataFrame) -> DataFrame:
    """Name keys present on only one side, with row counts and the smallest raw name."""
    def side(df: DataFrame, col: str, label: str) -> DataFrame:
        return (df.where(F.col(col).isNotNull())
                .groupBy(name_key(F.col(col)).alias("name_key"))
                .agg(F.count(F.lit(1)).alias("rows"), F.min(col).alias("example_name"))
                .withColumn("side", F.lit(label)))

    cat = side(catalog, "pl_name", "catalog_only")
    sup = side(supplement, "pl_name_local", "supplement_only")
    only_cat = cat.join(sup.select("name_key"), "name_key", "left_anti")
    only_sup = sup.join(cat.select("name_key"), "name_key", "left_anti")
    return only_cat.unionByName(only_sup).select("name_key", "side", "rows", "example_name")


def match_near_names(catalog: DataFrame, supplement: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of name keys found on one side only that are at most max_edits edits apart, with their smallest raw names.

    The merge leaves these planets without supplement values; a curator can tell which pairs are one planet.
    """
    # Each side is joined twice, so the leftovers are found once.
    left_over = checkpointed(supplement_match_report(catalog, supplement))
    sides = [left_over.where(F.col("side") == side).select(F.col("name_key").alias("key"), "example_name")
             for side in ("catalog_only", "supplement_only")]
    pairs = near_pairs(*[side.select("key") for side in sides], max_edits)
    names = [side.select(F.col("key").alias(key), F.col("example_name").alias(name))
             for side, key, name in zip(sides, ("left", "right"), ("catalog_name", "supplement_name"))]
    return (pairs.join(names[0], "left").join(names[1], "right")
            .select(F.col("left").alias("catalog_key"), F.col("right").alias("supplement_key"), "edits", "catalog_name", "supplement_name"))
