"""Documents that contain test items of a benchmark, found by greedy string tiling.

Every run of `min_words` words of the test items is a seed; a rolling Karp-Rabin hash over each document
finds the runs that may be seeds, and a join tells which items they belong to and where.  Seeds in a row
are a match.  The longest match is marked first and its words are taken out of all others, and so on
until no match of `min_words` words is left.  The marked share of a test item is its coverage, which does
not depend on the order in which its parts stand in the document.

The items never pass through the driver.  What every executor gets is a bitmap of fixed size that tells
which hashes can be seeds, so that only few runs of the documents travel to the join.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycatalog.llm.common import broadcast_if_below, text_or_empty
from skycatalog.session import checkpointed

MIN_WORDS = 5
MIN_COVERAGE = 0.5
# Scripts written without spaces count every character as a word: kana, Han, Thai, Lao, Burmese and Khmer.
UNSPACED = "぀-ヿ㐀-鿿\U00020000-\U0003ffff฀-๿຀-໿က-႟ក-៿"
WORD = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
BASE = np.uint64(0x9E3779B97F4A7C15)
PIECE = 1 << 20  # characters split into words at a time
BITMAP_BITS = 25  # the bitmap has 2 ** BITMAP_BITS bits, 4 MB
BITMAP_ROW = 1 << 15  # bits in one row of Spark's bitmap functions
KNOWN_WORDS = 1 << 20  # word hashes kept in memory


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        code = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
        return code


def word_codes(text: str | None, hashes: _WordHashes) -> np.ndarray:
    """The hash of each word of a text, case ignored."""
    text, parts, at = (text or "").lower(), [], 0
    while at < len(text):
        end = at + PIECE
        while end < len(text) and (text[end].isalnum() or text[end] == "_"):
            end += 1
        words = WORD.findall(text, at, end)
        parts.append(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
        at = end
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def rolled(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` words from each place on."""
    n = max(len(codes) - size + 1, 0)
    found = np.full(n, size, np.uint64)
    for k in range(size if n else 0):
        found = found * BASE + codes[k:k + n]
    found ^= found >> np.uint64(32)
    return found * BASE


def tiled(seeds: Iterable[tuple[int, int]], size: int) -> int:
    """Words of an item that lie in tiles, from its seeds of `size` words as (place in the item, place in the text)."""
    seeds = set(seeds)
    matches = []
    for place, at in seeds:
        if (place - 1, at - 1) not in seeds:
            n = 1
            while (place + n, at + n) in seeds:
                n += 1
            matches.append((1 - n - size, place, at))
    heapq.heapify(matches)
    taken, used = set(), set()
    while matches:
        length, place, at = heapq.heappop(matches)
        free = [place + k not in taken and at + k not in used for k in range(-length)]
        if all(free):
            taken.update(range(place, place - length))
            used.update(range(at, at - length))
            continue
        start = None  # what earlier tiles left of this match goes back in line
        for k, ok in enumerate([*free, False]):
            if ok and start is None:
                start = k
            elif not ok and start is not None:
                if k - start >= size:
                    heapq.heappush(matches, (start - k, place + start, at + start))
                start = None
    return len(taken)


def _text_key() -> Column:
    return F.md5(text_or_empty())


def _item_seeds(benchmark: DataFrame, min_words: int) -> DataFrame:
    """item (key of its text), words, size, seed and place; an item below `min_words` words is one seed."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            for item, text in zip(batch["item"], batch["text"]):
                codes = word_codes(text, hashes)
                size = min(min_words, len(codes))
                if size:
                    seeds = rolled(codes, size).view(np.int64)
                    yield pd.DataFrame({"item": item, "words": len(codes), "size": size, "seed": seeds, "place": np.arange(len(seeds))})

    texts = benchmark.select(_text_key().alias("item"), "text").dropDuplicates(["item"])
    return texts.mapInPandas(read, "item string, words int, size int, seed long, place int")


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """One bit per value of the first BITMAP_BITS bits of a seed: whether there is such a seed."""
    number = F.shiftrightunsigned("seed", 64 - BITMAP_BITS) + 1
    rows = (seeds.groupBy(F.bitmap_bucket_number(number).alias("row"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")).collect())
    bits = np.zeros((1 << BITMAP_BITS) // BITMAP_ROW * (BITMAP_ROW // 8), np.uint8).reshape(-1, BITMAP_ROW // 8)
    for row in rows:
        bits[row["row"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def coverages(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """text_key, item and coverage for each different text and each different item of which it has a tile."""
    seeds = checkpointed(_item_seeds(benchmark, min_words))
    sizes = sorted(r["size"] for r in seeds.select("size").distinct().collect())  # at most min_words numbers
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(seeds))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, bits = _WordHashes(), bitmap.value
        for batch in batches:
            for key, text in zip(batch["text_key"], batch["text"]):
                codes = word_codes(text, hashes)
                for size in sizes:
                    found = rolled(codes, size)
                    number = found >> np.uint64(64 - BITMAP_BITS)
                    at = np.flatnonzero(bits[number >> np.uint64(3)] >> (number & np.uint64(7)).astype(np.uint8) & 1)
                    if len(at):
                        yield pd.DataFrame({"text_key": key, "size": size, "seed": found[at].view(np.int64), "at": at})

    places = (docs.select(_text_key().alias("text_key"), "text")
              .mapInPandas(search, "text_key string, size int, seed long, at int").distinct())
    matched = (places.join(broadcast_if_below(seeds), ["seed", "size"]).groupBy("text_key", "item", "words", "size")
               .agg(F.collect_list("place").alias("places"), F.collect_list("at").alias("ats")))

    def covered(places: pd.Series, ats: pd.Series, size: pd.Series) -> pd.Series:
        return pd.Series([tiled(zip(p.tolist(), a.tolist()), n) for p, a, n in zip(places, ats, size)], dtype="int64")

    covered.__annotations__ = {"places": pd.Series, "ats": pd.Series, "size": pd.Series, "return": pd.Series}
    return matched.select("text_key", "item", (F.pandas_udf(covered, "long")("places", "ats", "size") / F.col("words")).alias("coverage"))


def contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """doc_id, item_id and coverage of each test item that a document covers to at least `min_coverage`.

    Words are compared without case and punctuation; in scripts without spaces each character is a word.
    An item of fewer than `min_words` words must stand in the document as a whole.  NULL and empty texts
    match nothing, repeated rows of either table give repeated results, NULL ids are kept, and an empty
    table gives an empty result.
    """
    found = checkpointed(coverages(docs, benchmark, min_words).where(F.col("coverage") >= min_coverage))
    items = benchmark.select(_text_key().alias("item"), "item_id")
    return (docs.select(_text_key().alias("text_key"), F.col("doc_id").cast("long").alias("doc_id"))
            .join(broadcast_if_below(found), "text_key").join(broadcast_if_below(items), "item")
            .select("doc_id", "item_id", "coverage"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS,
                         min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The documents that cover no test item to `min_coverage`, with all their columns."""
    found = coverages(docs, benchmark, min_words).where(F.col("coverage") >= min_coverage)
    leaks = checkpointed(found.select(F.col("text_key").alias("_leak")).distinct())
    return docs.join(broadcast_if_below(leaks), _text_key() == F.col("_leak"), "left_anti")
