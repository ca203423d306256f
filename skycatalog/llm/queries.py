"""The text operators applied to the tables of a folder: each function takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycatalog.llm import (bpe, decontaminate, divergence, exact_dedup, language, line_dedup, mixing, personal_data,
                            sharding, simhash, site_text, whitening)
from skycatalog.sources.tables import read_table

# The mix: two thirds long texts, English up to half of each form, all sources of a language alike.
LONG_WORDS = 200
MIX_LEVELS = ("form", "lang", "source")
MIX_WEIGHTS = {"form": {"long": 2.0, "short": 1.0}, "lang": {"en": 3.0}}


def with_form(docs: DataFrame) -> DataFrame:
    """Adds `form`: `long` for texts of at least LONG_WORDS words, else `short`."""
    return docs.withColumn("form", F.when(mixing.count_tokens() >= LONG_WORDS, "long").otherwise("short"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without later copies of runs of lines."""
    docs = read_table(spark, folder, "documents")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "text", "lines_removed")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the pattern matches and all spans."""
    return personal_data.span_digests(personal_data.find_personal_data(read_table(spark, folder, "documents")))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with equal texts and name the one of each group that stays."""
    return exact_dedup.exact_groups(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain benchmark items, with the share of the item they cover."""
    return decontaminate.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into one of 40 contiguous shards of nearly equal byte size."""
    placed = sharding.shard_rows(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A mix as large as the corpus: how often each document is used, at most four times."""
    docs = with_form(read_table(spark, folder, "documents"))
    mixed = mixing.mix_sources(docs, MIX_LEVELS, MIX_WEIGHTS, budget_share=1.0, max_epochs=4)
    return mixed.select("doc_id", *MIX_LEVELS, "tokens", "copies")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document it is linked to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, predicted by a model that never saw the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    found = language.with_language(docs.select("doc_id", "text"), language.train(docs))
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return site_text.extract_text(read_table(spark, folder, "pages"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every whole embedding on the four strongest components, whitened over the distinct vectors."""
    found = whitening.whiten(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def encoded_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them.

    Without a path, the tokenizer is word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = bpe.load_tokenizer(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    decoded = bpe.decode(bpe.encode(read_table(spark, folder, "documents"), tokenizer), tokenizer)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256",
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source departs from the other sources of its language, and by which terms."""
    return divergence.divergence(read_table(spark, folder, "documents"))
