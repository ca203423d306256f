"""Contiguous shards of equal byte size, cut from global prefix sums.

Documents are put in order of (text hash, doc_id), so equal texts lie side by side.  Each partition
of that order totals its bytes; the totals before a partition plus the running sum inside it give
every document its position in the corpus measured in bytes, and shard boundaries are equal steps of
that scale.  Only partition totals and boundaries, never rows, pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycatalog.llm.common import running_totals, text_or_empty

SHARDS = 40
ROW_BYTES = 16  # fixed cost of a row beside its text


def document_bytes() -> Column:
    """UTF-8 bytes of the text plus the fixed cost of a row; a NULL text has no bytes."""
    return (F.octet_length(text_or_empty()) + F.lit(ROW_BYTES)).cast("long")


def _place() -> list[Column]:
    return [F.xxhash64(text_or_empty()).alias("text_key"),
            F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("id_key")]


def shard_rows(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot, without the text.

    Shard sizes differ from an equal share by less than the size of one document.  `slot` numbers the
    rows of a shard from 0 without gaps.  NULL ids come first among equal texts, repeated rows are
    rows of their own, and an empty table gives an empty result.  Other columns are ignored.
    """
    narrow = docs.select("doc_id", document_bytes().alias("size"),
                         F.crc32(text_or_empty()).alias("text_crc32"), *_place())
    placed = running_totals(narrow, [], ["text_key", "id_key"], "size")
    total = docs.select(F.sum(document_bytes())).first()[0] or 1
    # The middle of a document decides its shard.
    middle = F.expr(f"(2 * before + size) * {shards}L div {2 * total}L")
    cut = placed.withColumn("shard", F.least(middle, F.lit(shards - 1)).cast("int"))
    first = F.broadcast(cut.groupBy("shard").agg(F.min("row").alias("first_row")))  # one row per shard
    return (cut.join(first, "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot"),
                    "text_key", "id_key"))


def with_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents with all their columns and the column `shard` (which replaces one of that name).

    The boundaries, at most one per shard, are found on narrow rows and compared with each document
    where it lies, so texts are not shuffled.
    """
    starts = (shard_rows(docs, shards).groupBy("shard").agg(F.min(F.struct("text_key", "id_key")).alias("at"))
              .orderBy("shard").collect())
    here = F.struct(*_place())
    shard = F.lit(starts[0]["shard"] if starts else 0)
    for row in starts[1:]:
        start = F.struct(F.lit(row["at"]["text_key"]).cast("long").alias("text_key"),
                         F.lit(row["at"]["id_key"]).cast("long").alias("id_key"))
        shard = F.when(here >= start, F.lit(row["shard"])).otherwise(shard)
    return docs.withColumn("shard", shard.cast("int"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the documents below `path`, one folder `shard=N` per shard, with one file each."""
    with_shards(docs, shards).repartition(shards, "shard").write.partitionBy("shard").parquet(path)
