"""Near duplicates by SimHash fingerprints, linked through covering-code anchors.

A fingerprint has 64 bits; two link when they differ in at most four.  Then they differ in at most two
bits of one half, and some word halfway is within one bit of both halves.  The anchors are the words of
a perfect code on 31 bits with one free bit beside it: every word of 32 bits is within one bit (the
covering radius) of an anchor, so linked fingerprints meet at an anchor within two bits of both, the
radius plus the half threshold on either side.  A fingerprint is copied to its at most 17 such anchors
per half, and the fingerprints of one anchor are compared bit by bit over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycatalog.llm.common import text_or_empty
from skycatalog.session import checkpointed

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BLOCK = 1 << 16  # shingles hashed at a time, so a long text needs no more memory than a short one


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text in UTF-8, as a signed 64-bit number: the majority of its shingles' XXH64 bits."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(tokens))
    first, last = starts[:len(tokens) - width + 1].tolist(), ends[width - 1:].tolist()
    digest, counts = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for at in range(0, len(first), BLOCK):
        hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(first[at:at + BLOCK], last[at:at + BLOCK])])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(first)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_key (hash of the text) and fingerprint of every document; a NULL or blank text has fingerprint 0."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t.as_buffer().to_pybytes(), words) for t in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], ["doc_id", "text_key", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()).alias("text_key"),
                        text_or_empty().cast("binary").alias("text"))
    return texts.mapInArrow(hashed, "doc_id long, text_key long, fingerprint long")


def _error_words() -> list[list[int]]:
    """For each syndrome of the code, the words that lead from a half to its anchors within two bits."""
    free = 1 << 31  # bits 0 to 30 are positions 1 to 31 of the code
    bit = lambda position: 1 << (position - 1)
    words = [[0, free]]
    for s in range(1, 32):
        pairs = [bit(i) | bit(i ^ s) for i in range(1, 32) if i < i ^ s]
        words.append([bit(s), bit(s) | free, *pairs])
    return words


def anchors(half: Column) -> Column:
    """The anchors within two bits of a 32-bit word."""
    checks = [sum(1 << (p - 1) for p in range(1, 32) if p >> j & 1) for j in range(5)]
    syndrome = sum((F.bit_count(half.bitwiseAND(F.lit(c))) % 2 * (1 << j) for j, c in enumerate(checks)), F.lit(0))
    table = F.array(*[F.array(*[F.lit(w).cast("long") for w in words]) for words in _error_words()])
    return F.transform(F.get(table, syndrome), lambda w: half.bitwiseXOR(w))


def _forest(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect, within each run of equal keys, the prints at most `max_bits` apart."""
    root = np.arange(len(keys))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links, alive, step = [], np.arange(len(keys)), 1
    while True:
        alive = alive[alive + step < len(keys)]
        alive = alive[keys[alive] == keys[alive + step]]
        if not len(alive):
            return links
        near = alive[np.bitwise_count(prints[alive] ^ prints[alive + step]) <= max_bits]
        near = near[root[near] != root[near + step]]
        for i in near.tolist():
            a, b = find(i), find(i + step)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((i, i + step))
        if len(near):
            while not np.array_equal(up := root[root], root):
                root = up
        if step & (step - 1) == 0:  # now and then, leave out keys whose prints are all connected
            first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            whole = np.maximum.reduceat(root, first) == np.minimum.reduceat(root, first)
            alive = alive[~np.repeat(whole, np.diff(np.append(first, len(keys))))[alive]]
        step += 1


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links a, b between distinct fingerprints (column `fingerprint`) that connect all those within `max_bits`.

    The result connects the same fingerprints as all pairs would, with fewer links than fingerprints at
    each anchor.  `max_bits` may be at most 4, what the anchors cover.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"anchors cover {MAX_BITS} bits, not {max_bits}")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                keys = np.concatenate((keys, batch.column(0).to_numpy(zero_copy_only=False)))
                prints = np.concatenate((prints, batch.column(1).to_numpy(zero_copy_only=False)))
                cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on
            else:
                cut = len(keys)
            if cut:
                found = np.array(_forest(keys[:cut], prints[:cut].view(np.uint64), max_bits), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(prints[found[:, 0]]), pa.array(prints[found[:, 1]])], ["a", "b"])
                keys, prints = keys[cut:], prints[cut:]

    low = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fingerprint", 32)
    spread = prints.select("fingerprint", F.explode(F.concat(
        anchors(low), F.transform(anchors(high), lambda a: a + F.lit(1 << 32)))).alias("anchor"))
    return (spread.select("anchor", "fingerprint").repartition("anchor").sortWithinPartitions("anchor", "fingerprint")
            .mapInArrow(compared, "a long, b long").distinct())


def components(edges: DataFrame) -> DataFrame:
    """node and root, the smallest node it is connected to, for all nodes of the links a, b.

    Alternates two steps until nothing changes: each node's larger neighbours move to its smallest
    neighbour, then its smaller ones do.  Rounds grow with the logarithm of the longest path.
    """
    def state(e: DataFrame):
        return e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).where("a != b").distinct())
        edges = checkpointed(small)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, text_key, fingerprint (signed 64-bit number), root and component_id.

    `component_id` is the smallest doc_id reachable over links, `root` the smallest fingerprint.  Equal texts have equal fingerprints
    and count as one until the end.  Blank texts link like others through fingerprint 0.  Repeated rows
    stay rows of their own, NULL ids take part but never name a component that has other ids, and an
    empty table gives an empty result.  Other columns are ignored.
    """
    marked = checkpointed(fingerprints(docs, words))
    distinct = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    roots = checkpointed(components(links(distinct, max_bits)))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    answers = rooted.join(named, "root").select("fingerprint", "root", "component_id")
    return marked.join(answers, "fingerprint").select("doc_id", "text_key", "fingerprint", "root", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates, with all its columns: the one with the smallest doc_id.

    NULL ids come last.  Of rows repeated with the same doc_id and text one stays, and a doc_id shared by
    different texts counts once per text.  An empty table gives an empty result.
    """
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    id_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    first = (near_duplicates(docs, words, max_bits).groupBy("root").agg(F.min(place).alias("first"))
             .select("first.doc_id", F.col("first.text_key").alias("_text_key")).select(id_key.alias("_id_key"), "_text_key"))
    keyed = docs.withColumns({"_id_key": id_key, "_text_key": F.xxhash64(text_or_empty())})
    # The join has brought repeated rows together already, so leaving out all but one moves no text again.
    return keyed.join(first, ["_id_key", "_text_key"]).dropDuplicates(["_id_key", "_text_key"]).select(*docs.columns)
