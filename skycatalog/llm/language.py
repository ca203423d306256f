"""Language identification with a string kernel.

The blended-spectrum kernel of two texts counts the character n-grams, from one to `max_n` characters,
that are present in both, divided by the root of the product of their own counts.  Landmark texts drawn
from the labelled sample give a Nyström approximation of the kernel, on which one ridge regression per
language is fitted against the rest.  Since the kernel is linear in n-gram presence, kernel, Nyström map
and regression fold into one matrix, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_N = 3
LANDMARKS = 200
SAMPLE_PER_LANGUAGE = 300
RIDGE = 0.1
HASH_BITS = 21  # n-grams are told apart by hashes of this many bits, whatever the script
FACTOR = np.uint32(0x9E3779B1)
PIECE = 1 << 20  # characters read at a time
UNKNOWN = "und"


class Spectrum:
    """The n-grams of the landmark texts, numbered."""

    def __init__(self, texts: list[str], max_n: int = MAX_N):
        self.max_n = max_n
        self.number = [np.full(1 << HASH_BITS, -1, np.int32) for _ in range(max_n)]
        self.size = 0
        for n, table in enumerate(self.number, 1):
            present = np.unique(np.concatenate([g for t in texts for g in self._grams(t, n)]))
            table[present] = np.arange(self.size, self.size + len(present))
            self.size += len(present)

    @staticmethod
    def _points(text: str) -> np.ndarray:
        points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        return np.where((points >= 9) & (points <= 13), np.uint32(32), points)

    def _grams(self, text: str, n: int) -> Iterator[np.ndarray]:
        for at in range(0, len(text), PIECE):
            points = self._points(text[at:at + PIECE + n - 1])
            grams = points[:max(len(points) - n + 1, 0)]
            for k in range(1, n):
                grams = (grams ^ (grams >> np.uint32(15))) * FACTOR + points[k:k + len(grams)]
            grams = (grams ^ (grams >> np.uint32(15))) * FACTOR
            yield grams >> np.uint32(32 - HASH_BITS)

    def presence(self, texts: list[str]) -> np.ndarray:
        """One row per text: each n-gram present, scaled to length one."""
        rows = np.zeros((len(texts), self.size + 1), np.float32)
        for row, text in zip(rows, texts):
            for n, table in enumerate(self.number, 1):
                for grams in self._grams(text, n):
                    row[table[grams]] = 1  # -1, for n-grams no landmark has, falls into the last column
        rows = rows[:, :-1]
        return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    spectrum: Spectrum | None
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score (0 to 1) of each text; UNKNOWN and 0 for a text without any letter."""
        known = [i for i, t in enumerate(texts) if self.spectrum and t and any(map(str.isalpha, t))]
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        for at in range(0, len(known), 256):
            part = known[at:at + 256]
            margins = self.spectrum.presence([texts[i] for i in part]) @ self.weights
            for i, margin in zip(part, margins):
                best = int(margin.argmax())
                names[i], scores[i] = self.languages[best], float(np.clip((margin[best] + 1) / 2, 0, 1))
        return names, scores


def fit(texts: list[str], labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE, seed: int = 7) -> LanguageModel:
    """Fit on texts with their languages; without any text the model knows no language."""
    languages = sorted(set(labels))
    if not texts:
        return LanguageModel([], None, np.empty((0, 0)))
    order = np.random.default_rng(seed).permutation(len(texts))
    chosen = [texts[i] for i in order[:landmarks]]
    spectrum = Spectrum(chosen)
    base = spectrum.presence(chosen)
    values, vectors = np.linalg.eigh((base @ base.T).astype(np.float64))
    strong = values > 1e-6 * values[-1]
    nystrom = base.T @ (vectors[:, strong] / np.sqrt(values[strong]))
    target = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    features = np.concatenate([spectrum.presence(texts[i:i + 256]) @ nystrom for i in range(0, len(texts), 256)])
    solved = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ target)
    return LanguageModel(languages, spectrum, (nystrom @ solved).astype(np.float32))


def held_out() -> Column:
    """A quarter of the documents, by a checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, seed: int = 7) -> LanguageModel:
    """Fit on about `per_language` labelled documents of each language, none of them held out."""
    labelled = docs.where(F.col("lang").isNotNull() & ~held_out())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, per_language / n))).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    rows = labelled.where((draw < share) & F.col("text").rlike(r"\p{L}")).select("doc_id", "lang", "text").collect()
    rows.sort(key=lambda r: (str(r["doc_id"]), r["lang"], r["text"]))
    return fit([r["text"] for r in rows], [r["lang"] for r in rows], seed=seed)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with all their columns, `lang_pred` and `score`, from the text alone.

    NULL texts and texts without a letter get `und` and 0.  Repeated rows get equal answers, and an
    empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict([t if isinstance(t, str) else None for t in texts])
        return pd.DataFrame({"lang_pred": names, "score": scores})

    predict.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    found = F.pandas_udf(predict, "lang_pred string, score double")(F.col("text"))
    keep = [c for c in docs.columns if c not in ("lang_pred", "score", "_language")]
    return docs.select(*keep, found.alias("_language")).select(*keep, "_language.lang_pred", "_language.score")
