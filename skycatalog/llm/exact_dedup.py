"""Exact duplicates by a tree-merge of digest runs.

Every document gets the SHA-256 digest of its text with white space normalised.  The documents are
dealt to leaves; each leaf holds one run, a row per digest with its smallest identifier and count.
Leaves exchange runs in rounds: in each round `fan_in` neighbouring nodes merge their runs into one,
keeping the smallest identifier per digest, until one run is left.  No node ever holds more than one
row per digest, so a text that fills a third of the corpus costs each node one row.  The answers go
back down by (digest, leaf), which spreads the copies of one text over all leaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycatalog.llm.common import SPACES, text_or_empty
from skycatalog.session import checkpointed

LEAVES = 256
FAN_IN = 16


def exact_groups(docs: DataFrame, leaves: int = LEAVES, fan_in: int = FAN_IN) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical after each run of ASCII white space became one space; a
    NULL text is an empty text.  The row with the smallest doc_id of a group is kept (NULL ids sort
    last).  Rows repeated with the same doc_id and text count as copies, and only one of them is kept.
    An empty table gives an empty result.  Other columns are ignored.
    """
    normal = F.regexp_replace(text_or_empty(), SPACES, " ")
    digests = docs.select("doc_id", F.sha2(normal, 256).alias("text_sha256"), F.length(normal).alias("chars"))
    # Repeated rows become one row with a count, so that exactly one of them can be the kept one.
    rows = checkpointed(digests.groupBy("doc_id", "text_sha256", "chars").agg(F.count(F.lit(1)).alias("copies"))
                        .withColumn("leaf", F.pmod(F.xxhash64("doc_id"), F.lit(leaves)).cast("int")))
    # The length travels with the digest and must agree at every merge.
    key = ["text_sha256", "chars"]
    runs = (rows.groupBy(*key, "leaf").agg(F.min("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")))
    merged, nodes = runs.withColumnRenamed("leaf", "node"), leaves
    while nodes > 1:
        nodes = -(-nodes // fan_in)
        merged = (merged.withColumn("node", F.expr(f"node div {fan_in}"))
                  .groupBy(*key, "node").agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    answers = runs.select(*key, "leaf").join(merged.drop("node"), key)
    found = rows.join(answers, [*key, "leaf"])
    return (found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    "text_sha256"))
