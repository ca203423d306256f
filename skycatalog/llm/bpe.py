"""BPE encoding and decoding through a table of distinct words.

A word is a run of characters without ASCII white space.  No token of the tokenizer spans two words, so a
text's tokens are those of its words in order, and every distinct word is encoded once.  Most words of a text
are frequent ones.  Their table has a bounded size and is sent to all tasks, which turn each text into a short
list of word numbers with gaps.  The words in the gaps are shuffled, so that all occurrences of a word lie side
by side and get the ids of one encoding.  One more shuffle brings the numbers of each text and the ids for its
gaps together, in order, and the ids are put into their places.
Decoding looks up the piece of each id.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from skycatalog.llm.common import text_or_empty
from skycatalog.llm.perfect_hash import PerfectHash, Spans

FREQUENT = 700_000  # words in the table that all tasks hold
LONGEST = 64  # bytes of a word in that table, unless it is among the HOTTEST
HOTTEST = 256
SAMPLE_BYTES = 192 << 20  # of text in which frequent words are looked for; this affects speed, not results
SLICE_BYTES = 1 << 20  # of text split into words at a time
ENCODED_BYTES = 64 << 10  # of words encoded at a time
ROWS = 500  # texts filled at a time
WORDS = 500_000  # words after which fewer texts are filled at a time
TEXT = bytes(4)  # before the word numbers of a text; its gaps are counted from 1


def load_tokenizer(path: str) -> Tokenizer:
    """A tokenizer that neither cuts nor pads texts."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _slices(batch, texts: pa.Array, size: int):
    """The batch in slices whose texts have about `size` bytes; a longer text is in one slice."""
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // size
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    return (batch.slice(a, b - a) for a, b in zip(bounds, bounds[1:]) if b > a)


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and where those of each text start and end."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    full = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    return words.filter(pa.array(full)), np.append(0, np.cumsum(full))[lists.offsets.to_numpy()]


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2^24, compressed: all low bytes, then all middle and all high ones."""
    planes = numbers.astype("<i4").view(np.uint8).reshape(-1, 4)[:, :3].T.tobytes()
    return len(planes).to_bytes(4, "big") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[4:], int.from_bytes(data[:4], "big"), codec="zstd", asbytes=True)
    low, middle, high = np.frombuffer(planes, np.uint8).reshape(3, -1).astype(np.int32)
    return low | middle << 8 | high << 16


def _encoded(tokenizer: Tokenizer, words: pa.Array, id_type: str) -> list[bytes]:
    """The ids of each word."""
    found = []
    for some in _slices(words, words, ENCODED_BYTES):
        lists = [e.ids for e in tokenizer.encode_batch_fast(some.to_pylist(), add_special_tokens=False)]
        ends = (np.cumsum([0, *map(len, lists)]) * np.dtype(id_type).itemsize).tolist()
        ids = np.fromiter(chain.from_iterable(lists), id_type).tobytes()
        found += [ids[a:b] for a, b in zip(ends, ends[1:])]
    return found


def _with_ids(words: DataFrame, definition, id_type: str) -> DataFrame:
    """The table with `part`, the ids behind the four bytes of `at`, in place of its last columns `at` and `word`.

    Equal words that lie side by side in a batch are encoded once.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core
        tokenizer = Tokenizer.from_str(definition.value)
        for batch in batches:
            distinct = batch.column("word").dictionary_encode()
            ids = _encoded(tokenizer, distinct.dictionary, id_type)
            at = batch.column("at").to_numpy().astype(">i4").tobytes()
            found = [at[4 * i:4 * i + 4] + ids[k] for i, k in enumerate(distinct.indices.to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(found, pa.binary())], [*batch.schema.names[:-2], "part"])

    return words.mapInArrow(encode, T.StructType([*words.schema.fields[:-2], T.StructField("part", T.BinaryType())]))


class WordNumbers:
    """Numbers words from 1, first those of up to LONGEST bytes.  Any other word gets 0."""

    def __init__(self, short: list[bytes], long: list[bytes]):
        self.short = PerfectHash(short)
        self.long = {word: i for i, word in enumerate(long, len(short) + 1)}

    def number(self, words: pa.Array) -> np.ndarray:
        """The number of each word; equal words are looked up once."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.cast(pa.binary())
        lengths = pc.binary_length(distinct).to_numpy(zero_copy_only=False).astype(np.int64)
        text = np.frombuffer(bytes(distinct.buffers()[2] or b"") + bytes(8), np.uint8)
        numbers, short = np.zeros(len(distinct), np.int32), np.flatnonzero(lengths <= LONGEST)
        spans = Spans(text, np.cumsum(lengths) - lengths, lengths)[short]
        numbers[short] = self.short.number(spans, spans.hashes()) + 1
        if self.long:
            long = np.flatnonzero(lengths > LONGEST)
            numbers[long] = [self.long.get(word, 0) for word in distinct.take(pa.array(long)).to_pylist()]
        return numbers[coded.indices.to_numpy()]


@dataclass
class WordIds:
    """The ids of numbered words in one array, and where those of each word start.  Word 0 stands for all others."""

    ids: np.ndarray
    starts: np.ndarray


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for some in _slices(batch, batch.column("text"), SLICE_BYTES):
            counts = _split(some.column("text"))[0].value_counts()
            yield pa.RecordBatch.from_arrays(counts.flatten(), ["word", "count"])


def _frequent_words(texts: DataFrame, definition, id_type: str, limit: int) -> tuple[WordNumbers, WordIds]:
    """The numbers of the frequent words, the most frequent first, and their ids."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    drawn = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < (1 << 20) * SAMPLE_BYTES / max(size, 1))
    counts = drawn.select("text").mapInArrow(_count_words, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))
    order, length = [F.desc("count"), "word"], F.octet_length("word")
    short = counts.where(length <= LONGEST).orderBy(*order).limit(limit)
    long = counts.where((length > LONGEST) & (length <= LONGEST << 10)).orderBy(*order).limit(min(limit, HOTTEST))
    chosen = short.unionByName(long).repartition("word").select(
        F.col("word").alias("name"), (length > LONGEST).alias("long"), "count", F.lit(0).alias("at"), "word")
    found = _with_ids(chosen, definition, id_type).toArrow().sort_by([("long", "ascending"), ("count", "descending"), ("name", "ascending")])
    lists = [part[4:] for part in found.column("part").to_pylist()]
    ids = np.frombuffer(b"".join(lists), id_type)
    starts = np.cumsum([0, 0, *map(len, lists)]) // np.dtype(id_type).itemsize
    names, first_long = found.column("name").cast(pa.binary()).to_pylist(), len(found) - (pc.sum(found.column("long")).as_py() or 0)
    return WordNumbers(names[:first_long], names[first_long:]), WordIds(ids, starts.astype(np.int32))


def _numbered(frequent, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray]]:
    """Slices of the batches, the words of their texts, the words' numbers, and where those of each text start and end."""
    for batch in batches:
        for some in _slices(batch, batch.column("text"), SLICE_BYTES):
            words, bounds = _split(some.column("text"))
            yield some, words, frequent.value.number(words), bounds


def _number_words(frequent):
    """Each text as packed word numbers."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, numbers, bounds in _numbered(frequent, batches):
            parts = [TEXT + _packed(numbers[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(parts, pa.binary())], [*batch.schema.names[:-1], "part"])

    return number


def _rare_words(frequent):
    """One row per word without a number, with its place among those of its text."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, numbers, bounds in _numbered(frequent, batches):
            rare = np.flatnonzero(numbers == 0)
            text = np.searchsorted(bounds[1:], rare, side="right")
            places = np.arange(1, len(rare) + 1) - np.searchsorted(text, text)
            yield pa.RecordBatch.from_arrays([*[c.take(pa.array(text)) for c in batch.columns[:-1]], pa.array(places, pa.int32()), words.take(pa.array(rare))],
                                             [*batch.schema.names[:-1], "at", "word"])

    return find


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, np.ndarray, list[bytes]]]:
    """doc_id, word numbers and the ids in the gaps of each text, from sorted parts."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    for (doc_id, _), group in groupby(rows, itemgetter(0, 1)):
        copies, parts = 0, []
        for _, _, part in group:
            copies += part.startswith(TEXT)
            if not parts or part != parts[-1]:  # repeated rows have the same parts
                parts.append(part)
        numbers, gaps = _unpacked(parts[0][4:]), [part[4:] for part in parts[1:]]
        yield from repeat((doc_id, numbers, gaps), copies)


def _fill_ids(shared, id_type: str):
    """The ids of each text, and their digest, from its word numbers and the ids of the words in the gaps."""
    def filled(texts: list[tuple[object, np.ndarray, list[bytes]]], key: pa.DataType) -> pa.RecordBatch:
        doc_ids, numbers, gaps = zip(*texts)
        known, number = shared.value, np.concatenate(numbers)
        inside = [ids for text in gaps for ids in text]
        first, gap = known.starts[number], number == 0
        size = known.starts[number + 1] - first
        size[gap] = np.array([len(ids) for ids in inside], np.int32) // np.dtype(id_type).itemsize
        ends = np.append(0, np.cumsum(size, dtype=np.int64))
        in_gap = np.repeat(gap, size)
        ids = np.zeros(ends[-1], np.int32)
        ids[in_gap] = np.frombuffer(b"".join(inside), id_type)
        at = np.repeat(first - ends[:-1], size) + np.arange(ends[-1])
        ids[~in_gap] = known.ids[at[~in_gap]]
        bounds = ends[np.cumsum([0, *map(len, numbers)])]
        little = ids.astype("<u4")
        digests = [hashlib.sha256(little[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:])]
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
        return pa.RecordBatch.from_arrays([pa.array(doc_ids, key), lists, pa.array(digests, pa.string())],
                                          ["doc_id", "ids", "ids_sha256"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, words = [], 0
        start = list(islice(batches, 1))
        key = start[0].schema.field("doc_id").type if start else pa.null()
        for text in _texts(chain(start, batches)):
            waiting.append(text)
            words += len(text[1])
            if len(waiting) == ROWS or words > WORDS:
                yield filled(waiting, key)
                waiting, words = [], 0
        if waiting:
            yield filled(waiting, key)

    return fill


def encode(docs: DataFrame, tokenizer: Tokenizer, frequent_words: int = FREQUENT) -> DataFrame:
    """doc_id and `ids` of every row: what the tokenizer gives for the whole text, without added special tokens.

    `ids_sha256` is the lowercase hex digest of the ids as little-endian unsigned 32-bit integers.  A NULL
    text is an empty one and has no ids.  Repeated rows each get their ids, also if they share a doc_id with
    another text.  An empty table gives an empty result.  Other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    definition = context.broadcast(tokenizer.to_str())
    id_type = "<u2" if max(tokenizer.get_vocab(with_added_tokens=True).values(), default=0) < 1 << 16 else "<u4"
    # Rows that share a doc_id are told apart by their text.
    some_share = not docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    texts = docs.select("doc_id", text_or_empty().alias("text")).select(
        "doc_id", (F.xxhash64("text") if some_share else F.lit(0).cast("long")).alias("_text"), "text")
    frequent, ids = _frequent_words(texts, definition, id_type, frequent_words)
    shared, key = context.broadcast(frequent), texts.schema.fields[:2]
    numbers = texts.mapInArrow(_number_words(shared), T.StructType([*key, T.StructField("part", T.BinaryType())]))
    rare = texts.mapInArrow(_rare_words(shared), T.StructType([*key, T.StructField("at", T.IntegerType()), T.StructField("word", T.StringType())]))
    gaps = _with_ids(rare.repartition("word").sortWithinPartitions("word"), definition, id_type)
    parts = numbers.unionByName(gaps).repartition("doc_id", "_text").sortWithinPartitions("doc_id", "_text", "part")
    result = T.StructType([key[0], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("ids_sha256", T.StringType())])
    return parts.mapInArrow(_fill_ids(context.broadcast(ids), id_type), result)


def decode(table: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """The table with `decoded`: the pieces of `ids`, special ones included, with a space between two.

    That is the text of a tokenizer that has no decoder of its own; others are refused.  Ids that the
    vocabulary lacks are left out, and a row without ids has an empty text.
    """
    if tokenizer.decoder is not None:
        raise ValueError("the tokenizer joins its pieces in a way of its own")
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    pieces: list[str | None] = [None] * (max(vocabulary.values()) + 1)
    for piece, number in vocabulary.items():
        pieces[number] = piece
    known = F.from_json(F.lit(json.dumps(pieces)), "array<string>")
    return table.withColumn("decoded", F.coalesce(F.array_join(F.transform("ids", lambda number: F.get(known, number)), " "), F.lit("")))
