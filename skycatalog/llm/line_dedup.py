"""Removal of repeated runs of lines by winnowing over line hashes.

Each line of a document is hashed.  A window is a run of as many whole lines as it takes to reach
`min_chars` characters, line breaks not counted: one starts at every line and one ends at every line, so
any longer repeated run is made of such windows, grown both ways from its middle.  The smallest hash of a window is its fingerprint; two
documents that share a run share its fingerprints.  Windows that meet at a fingerprint and agree in all
their lines are matches, the first one in (doc_id, line) order stays, and the lines of the later ones
are deleted.  The first copy of a line is therefore never deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skycatalog.llm.common import text_or_empty

MIN_CHARS = 20


def _windows(lines: DataFrame, min_chars: int) -> DataFrame:
    """The windows of every document: fingerprint, hash of all lines, first and last line.

    Frames hold lines with text only, at most `min_chars` of them, however many empty lines stand
    between; the gaps are part of the hash.  An empty line has the window of the next line with text on
    its side, told apart by the distance, and stands for itself alone in it.
    """
    doc = Window.partitionBy("doc_id", "text_key")
    has_text = F.col("chars") > 0
    before = doc.orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    # Empty lines get places of their own, so that no frame holds two of them.
    lines = (lines.withColumn("gap", F.col("line") - F.last(F.when(has_text, F.col("line")), ignorenulls=True).over(before))
             .withColumn("start", F.when(has_text, F.coalesce(F.sum("chars").over(before), F.lit(0))).otherwise(F.col("line") * F.lit(min_chars).cast("long")))
             .withColumn("end", F.col("start") + F.col("chars"))
             .withColumn("linked", F.xxhash64("hash", "gap")).withColumn("has_text", has_text))
    same = Window.partitionBy("doc_id", "text_key", "has_text")
    frames = {"onward": same.orderBy("start").rangeBetween(0, min_chars - 1),
              "back": same.orderBy("end").rangeBetween(1 - min_chars, 0)}
    found = lines
    for name, frame in frames.items():
        full = F.sum("chars").over(frame) >= min_chars
        found = found.withColumn(name, F.when(full, F.struct(
            F.min("hash").over(frame).alias("fingerprint"),
            F.xxhash64(F.first("hash").over(frame), F.slice(F.collect_list("linked").over(frame), 2, min_chars)).alias("run"),
            F.min("line").over(frame).alias("first"),
            F.max("line").over(frame).alias("last"))))
    sides = {"onward": (doc.orderBy(F.desc("line")), "first"), "back": (doc.orderBy("line"), "last")}
    for name, (order, edge) in sides.items():
        near = F.last(name, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        found = found.withColumn("near", near).withColumn(name, F.when(F.col("has_text"), F.col(name)).when(F.col("near").isNotNull(), F.struct(
            F.col("near.fingerprint").alias("fingerprint"),
            F.xxhash64("near.run", F.col("line") - F.col(f"near.{edge}")).alias("run"),
            F.col("line").alias("first"), F.col("line").alias("last"))))
    return found.select("doc_id", "text_key", "line", F.explode(F.array("onward", "back")).alias("w")).select(
        "doc_id", "text_key", "line", "w.fingerprint", "w.run", "w.first", "w.last")


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """doc_id, text_key (hash of the text) and `repeated`, one flag per line of the document."""
    text = text_or_empty()
    lines = (docs.select("doc_id", F.xxhash64(text).alias("text_key"), F.posexplode(F.split(text, "\n")).alias("line", "words"))
             .select("doc_id", "text_key", "line", F.length("words").alias("chars"), F.xxhash64("words").alias("hash"))
             .repartition("doc_id", "text_key").dropDuplicates(["doc_id", "text_key", "line"]))
    windows = _windows(lines, min_chars)
    at = F.struct("doc_id", "text_key", "first", "last")
    firsts = (windows.where(F.col("run").isNotNull()).groupBy("fingerprint", "run")
              .agg(F.min(at).alias("origin"), F.max(at).alias("latest"))
              .where(F.col("origin") != F.col("latest")).drop("latest"))
    matched = windows.join(firsts, ["fingerprint", "run"], "left")
    # A run of equal lines overlaps its own copies; only those that start after its first copy are later.
    elsewhere = ~F.col("origin.doc_id").eqNullSafe(F.col("doc_id")) | (F.col("origin.text_key") != F.col("text_key"))
    later = F.col("origin").isNotNull() & (elsewhere | (F.col("first") > F.col("origin.last")))
    covered = F.when(later, F.sequence("first", "last")).otherwise(F.array("line"))
    flags = (matched.select("doc_id", "text_key", later.alias("repeated"), F.explode(covered).alias("line"))
             .repartition("doc_id", "text_key")
             .groupBy("doc_id", "text_key", "line").agg(F.max("repeated").alias("repeated")))
    return (flags.groupBy("doc_id", "text_key")
            .agg(F.sort_array(F.collect_list(F.struct("line", "repeated"))).alias("flags"))
            .select("doc_id", "text_key", F.col("flags.repeated").alias("repeated")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents without later copies of repeated runs, and `lines_removed`.

    Lines are compared exactly.  Runs below `min_chars` characters are left alone, so a short text
    that happens to repeat stays.  A NULL text stays NULL; a text of which every line is repeated
    becomes empty.  Rows repeated with the same doc_id and text are one document and get the same
    result.  An empty table gives an empty result; other columns pass through.
    """
    repeated = repeated_lines(docs, min_chars).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("repeated").alias("_repeated"))
    joined = docs.join(repeated, docs["doc_id"].eqNullSafe(F.col("_id"))
                       & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col("_key")))
    removed = F.size(F.filter("_repeated", lambda r: r)).cast("long")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.get("_repeated", i)), "\n")
    columns = [F.when(removed > 0, kept).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c)
               for c in docs.columns if c != "lines_removed"]
    return joined.select(*columns, removed.alias("lines_removed"))
