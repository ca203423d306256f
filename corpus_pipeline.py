"""A training corpus from raw documents: language, near duplicates, benchmark leaks, mix and shards.

Each stage takes (spark, docs, folder) and returns the documents it lets through; `run` writes every
stage's result below the session's shared work folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycatalog.llm import decontaminate, language, mixing, queries, sharding, simhash
from skycatalog.session import scratch_path
from skycatalog.sources.tables import read_table

MIX_SHARE = 0.8  # of the tokens that reach the mix; each document is used at most once


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in no known language."""
    found = language.with_language(docs, language.train(docs))
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain benchmark items."""
    return decontaminate.without_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draws the documents of each form, language and source to the target weights."""
    mixed = mixing.mix_sources(queries.with_form(docs), queries.MIX_LEVELS, queries.MIX_WEIGHTS, MIX_SHARE, max_epochs=1)
    return mixed.select(*docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the shard of each document."""
    return sharding.with_shards(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    root = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        path = f"{root}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
