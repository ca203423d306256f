"""How far the word use of each source departs from that of its language and of the other sources.

A first pass finds the terms that stand in enough documents of a language.  They get numbers from minimal
perfect hashes, one per shard of the terms, which are sent to all tasks.  A second pass over the texts adds
up, in one dense row of slots per language and source, how often each numbered term occurs.  When the hashes
are larger than a broadcast may be, the texts are read once for every batch of shards that is not.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skycatalog.llm.common import text_or_empty
from skycatalog.llm.perfect_hash import PerfectHash, Spans
from skycatalog.session import checkpointed

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCUMENTS = 30
TOP_TERMS = 50
SHARD_TERMS = 1 << 17
SHARD_ROOM = 1 << 32  # numbers set apart for each shard
BROADCAST_BYTES = 128 << 20
SLOT_BYTES = 96 << 20  # of the dense rows of one task
SLICE_BYTES = 4 << 20  # of text counted at a time
SCALE, SMOOTHING = 1_000_000_000, 5
BLOCK_TERMS = 8192
TILE_SOURCES = 256

# The bytes of a term in UTF-8: letters, with A to Z in lower case, and all bytes of characters beyond ASCII.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_TERM = np.isin(LOWER, [*range(97, 123), *range(128, 256)])


def _named(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")], text_or_empty().alias("text"))


def frequent_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """lang and term of every term that stands in at least `min_documents` documents of the language."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    # Translating is slow, so only terms with a capital go through it.
    terms = F.transform(F.array_distinct(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))),
                        lambda t: F.when(F.lower(t) == t, t).otherwise(F.translate(t, upper, lower)))
    found = docs.select("lang", F.explode(F.array_distinct(terms)).alias("term"))
    return found.groupBy("lang", "term").count().where(F.col("count") >= min_documents).select("lang", "term")


def _numbered_terms(terms: DataFrame, count: int) -> DataFrame:
    """A row per term with its number, and one per shard with the shard's pickled hash and its size."""
    def number(shard: pd.DataFrame) -> pd.DataFrame:
        words = sorted(shard["term"])
        table = pickle.dumps(PerfectHash([w.encode() for w in words]))
        first = int(shard["shard"].iloc[0]) * SHARD_ROOM
        return pd.DataFrame({"term": [*words, None], "number": [*range(first, first + len(words)), first],
                             "hash": [None] * len(words) + [table]})

    shards = -(-count // SHARD_TERMS)
    return (terms.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)))
            .groupBy("shard").applyInPandas(number, "term string, number long, hash binary"))


def _batches_of_shards(numbered: DataFrame, max_bytes: int) -> Iterator[DataFrame]:
    """The rows with hashes, in batches of at most `max_bytes` or one shard."""
    hashes = numbered.where("hash is not null")
    sizes = hashes.select("number", F.octet_length("hash").alias("size")).orderBy("number").collect()
    batch: list[int] = []
    room = max_bytes
    for row in sizes:
        if batch and row["size"] > room:
            yield hashes.where(F.col("number").isin(batch))
            batch, room = [], max_bytes
        batch.append(row["number"])
        room -= row["size"]
    if batch:
        yield hashes.where(F.col("number").isin(batch))


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[list[tuple], list[bytes]]]:
    """Groups and texts of a few documents at a time, those of one group together."""
    groups = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()))
    texts = batch.column("text").cast(pa.binary())
    some: tuple[list, list] = ([], [])
    size = 0
    for i in sorted(range(len(groups)), key=groups.__getitem__):
        text = texts[i].as_py()
        some[0].append(groups[i])
        some[1].append(text)
        size += len(text)
        if size >= SLICE_BYTES:
            yield some
            some, size = ([], []), 0
    yield some


def _terms(texts: list[bytes]) -> tuple[Spans, np.ndarray]:
    """All terms of the texts and, for each, the number of its text."""
    buffer = LOWER[np.frombuffer(b"\n" + b"\n".join(texts) + b"\n" + bytes(8), np.uint8)]
    edges = np.flatnonzero(np.diff(IN_TERM[buffer].view(np.int8)))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return Spans(buffer, starts, ends - starts), np.searchsorted(text_ends, starts, side="right")


def _count_slots(shared):
    """Occurrences of the numbered terms per language and source, from dense rows with a slot per term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = [(first, pickle.loads(table)) for first, table in shared.value]
        offsets = np.cumsum([0] + [table.size for _, table in shards])
        numbers = np.concatenate([first + np.arange(table.size) for first, table in shards])
        rows = max(1, SLOT_BYTES // (4 * len(numbers)))
        slots, row_of = np.zeros((rows, len(numbers)), np.int32), {}

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), row in row_of.items():
                some = np.flatnonzero(slots[row])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(some), pa.string()), pa.array([source] * len(some), pa.string()),
                     pa.array(numbers[some]), pa.array(slots[row, some].astype(np.int64))], ["lang", "source", "number", "count"])
            slots[:len(row_of)] = 0
            row_of.clear()

        for batch in batches:
            for groups, texts in _slices(batch):
                terms, text = _terms(texts)
                hashes = terms.hashes()
                slot = np.full(len(hashes), -1, np.int64)
                for offset, (_, table) in zip(offsets, shards):
                    left = np.flatnonzero(slot < 0)
                    found = table.number(terms[left], hashes[left])
                    slot[left[found >= 0]] = found[found >= 0] + offset
                known = slot >= 0
                slot, text = slot[known], text[known]
                for group in dict.fromkeys(groups):
                    if group not in row_of:
                        if len(row_of) == rows:
                            yield from counted()
                        row_of[group] = len(row_of)
                    # The documents of a group lie side by side.
                    first = groups.index(group)
                    lo, hi = np.searchsorted(text, [first, first + groups.count(group)])
                    np.add.at(slots[row_of[group]], slot[lo:hi], 1)
        yield from counted()

    return count


def count_terms(docs: DataFrame, terms: DataFrame, max_bytes: int = BROADCAST_BYTES) -> tuple[DataFrame, DataFrame]:
    """The terms (lang, term) with their numbers, and the occurrences (lang, source, number, count) above 0."""
    distinct = terms.select("term").distinct()
    count = distinct.count()
    if not count:
        return (terms.withColumn("number", F.lit(0).cast("long")),
                docs.select("lang", "source", F.lit(0).cast("long").alias("number"), F.lit(0).cast("long").alias("count")).limit(0))
    numbered = checkpointed(_numbered_terms(distinct, count))
    kept = checkpointed(terms.join(numbered.select("term", "number"), "term"))
    parts = []
    for batch in _batches_of_shards(numbered, max_bytes):
        shared = docs.sparkSession.sparkContext.broadcast([(r["number"], bytes(r["hash"])) for r in batch.collect()])
        parts.append(docs.mapInArrow(_count_slots(shared), "lang string, source string, number long, count long"))
    sums = reduce(DataFrame.unionByName, parts).groupBy("lang", "source", "number").agg(F.sum("count").alias("count"))
    # A term may be counted in languages where it is too rare.
    return kept, checkpointed(sums.join(kept.select("lang", "number"), ["lang", "number"]))


def _share(count: Column | str, total: str = "total", terms: str = "terms") -> Column:
    """1 + floor(SCALE * (count + SMOOTHING) / (total + SMOOTHING * terms)), in whole numbers of any size."""
    over = f"({total} + {SMOOTHING} * {terms})"
    return F.expr(f"1 + (cast({SCALE} as decimal(10,0)) * cast({count} + {SMOOTHING} as decimal(20,0))) div cast({over} as decimal(20,0))")


def _ranked(rows: DataFrame) -> Column:
    return F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank for every language and source of the documents.

    Part `pair` has each other source of the language with the summed difference of their shares of all
    frequent terms.  Part `term` has the `top_terms` frequent terms that the source uses most above its
    language.  NULL texts, languages and sources count as empty ones, repeated rows count each time, and a
    language without frequent terms gives pairs with value 0.  An empty table gives an empty result.  Other
    columns are ignored.
    """
    texts = _named(docs)
    kept, counts = count_terms(texts, checkpointed(frequent_terms(texts, min_documents)))
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = checkpointed(texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                          .join(sizes, "lang", "left").fillna(0, ["total", "terms"]))
    shares = counts.join(groups, ["lang", "source"]).select("lang", "source", "number", _share("count").alias("p"))
    pairs = _pair_distances(groups, shares, kept)
    language = counts.groupBy("lang", "number").agg(F.sum("count").alias("count"))
    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.first("terms").alias("terms"))
    usual = language.join(whole, "lang").select("lang", "number", _share("count").alias("q"))
    above = (shares.join(usual, ["lang", "number"]).where("p > q").join(kept, ["lang", "number"])
             .select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value")))
    top = above.withColumn("rank", _ranked(above)).where(F.col("rank") <= top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("rank", _ranked(pairs)).withColumn("part", F.lit("pair")).select(*columns)
            .unionByName(top.withColumn("part", F.lit("term")).select(*columns)))


def _pair_distances(groups: DataFrame, shares: DataFrame, kept: DataFrame) -> DataFrame:
    """The summed absolute difference of shares for each ordered pair of sources of a language.

    The terms are cut into blocks and the sources of a language into tiles, so a task holds one block of
    two tiles.  A source's share of a term it never uses is the same for all such terms.
    """
    block = F.expr(f"number div {SHARD_ROOM} * {SHARD_ROOM // BLOCK_TERMS} + number % {SHARD_ROOM} div {BLOCK_TERMS}")
    sizes = kept.groupBy("lang", block.alias("block")).agg(F.count(F.lit(1)).alias("size"))
    # The first block also serves languages without terms.
    blocks = (groups.select("lang", F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("size")).distinct()
              .unionByName(sizes).groupBy("lang", "block").agg(F.sum("size").alias("size")))
    tiles = groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / TILE_SOURCES).cast("int").alias("tiles"))
    unused = groups.select("lang", "source", F.when(F.col("terms") > 0, _share("0")).otherwise(0).alias("p")).join(blocks, "lang")
    used = shares.select("lang", "source", "p", block.alias("block"), "number")
    cells = unused.unionByName(used, allowMissingColumns=True).join(tiles, "lang")
    tile = F.pmod(F.xxhash64("source"), F.col("tiles")).cast("int")
    cells = (cells.withColumn("tile", tile).withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
             .withColumn("a", F.least("tile", "other")).withColumn("b", F.greatest("tile", "other")))

    def distances(cells: pd.DataFrame) -> pd.DataFrame:
        unused, used = cells[cells["number"].isna()].reset_index(drop=True), cells[cells["number"].notna()]
        row = pd.Series(unused.index, unused["source"])
        column, numbers = pd.factorize(used["number"])
        base = unused["p"].to_numpy(np.int64)
        p = np.repeat(base[:, None], len(numbers), axis=1)
        p[row[used["source"]].to_numpy(), column] = used["p"]
        rest = int(unused["size"].max()) - len(numbers) if len(unused) else 0
        tile, found = unused["tile"].to_numpy(), []
        for i, source in enumerate(unused["source"]):
            # Two different tiles: only pairs across them, since each also meets itself.
            others = np.flatnonzero((tile != tile[i]) | (cells["a"].iloc[0] == cells["b"].iloc[0]))
            others = others[others != i]
            value = np.abs(p[others] - p[i]).sum(axis=1) + rest * np.abs(base[others] - base[i])
            found.append(pd.DataFrame({"source": source, "item": unused["source"].to_numpy()[others], "value": value}))
        result = pd.concat(found)
        result.insert(0, "lang", cells["lang"].iloc[0])
        return result

    parts = cells.groupBy("lang", "block", "a", "b").applyInPandas(distances, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
