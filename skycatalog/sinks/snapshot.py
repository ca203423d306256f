"""Versioned publication of the five tables and of the type cache.

Spark has no multi-table transaction, so a publish writes every table into a new
version folder and writes the completion marker last.  Readers open only the
newest version that has its marker; a failed run leaves the previous version
current.  Nothing is ever overwritten in place, so a lazy plan that reads the
current version can safely write the next one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycatalog.schemas import TABLE_ORDER

MARKER = "_complete"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_versions(spark: SparkSession, root: str) -> list[str]:
    """Version folder names below root, oldest first (names sort by creation time)."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def new_version_name() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def mark_complete(spark: SparkSession, folder: str) -> None:
    fs, _ = _fs(spark, folder)
    jvm = spark.sparkContext._jvm
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{folder}/{MARKER}"), False).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/{MARKER}")


def latest_complete(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version below root, or None."""
    for name in reversed(list_versions(spark, root)):
        folder = f"{root}/{name}"
        if is_complete(spark, folder):
            return folder
    return None


def write_version(tables: dict[str, DataFrame], root: str) -> str:
    """Write the tables, parents first, into a new version below root, without its marker.

    Readers ignore the version until `mark_complete`, so checks can run on the
    written files before it becomes current.
    """
    folder = f"{root}/{new_version_name()}"
    for name in TABLE_ORDER:
        if name in tables:
            tables[name].write.mode("errorifexists").parquet(f"{folder}/{name}")
    return folder


def publish_tables(tables: dict[str, DataFrame], root: str) -> str:
    """Write the tables, parents first, into a new version below root; mark it complete last."""
    spark = next(iter(tables.values())).sparkSession
    folder = write_version(tables, root)
    mark_complete(spark, folder)
    return folder


def read_version(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables written into one version folder, complete or not."""
    return {name: spark.read.parquet(f"{folder}/{name}") for name in TABLE_ORDER
            if path_exists(spark, f"{folder}/{name}")}


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder this run created for its own intermediate data."""
    fs, hpath = _fs(spark, folder)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def read_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the newest complete version."""
    folder = latest_complete(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no complete snapshot below {root}")
    return read_version(spark, folder)


# Cells keep their outer spaces, quotes and line breaks.
CACHE_CSV = {"header": True, "escape": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": False,
             "ignoreTrailingWhiteSpace": False}
EMPTY_MARK = "\u0001"


def write_cache_version(cache: DataFrame, root: str, answers: DataFrame | None = None) -> str:
    """Write a cache as a new CSV version (UTF-8, header, quotes doubled); the read version is untouched.

    `answers` are what later runs should remember; see plans.enrich.
    """
    spark = cache.sparkSession
    folder = f"{root}/{new_version_name()}"
    cache.write.mode("errorifexists").options(**CACHE_CSV).csv(f"{folder}/cache")
    if answers is not None:
        answers.write.mode("errorifexists").parquet(f"{folder}/answers")
    mark_complete(spark, folder)
    return folder


def read_answers(spark: SparkSession, root: str) -> DataFrame | None:
    """The answers kept with the newest complete cache version, or None."""
    folder = latest_complete(spark, root)
    return spark.read.parquet(f"{folder}/answers") if folder and path_exists(spark, f"{folder}/answers") else None


def read_cache_version(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete cache version as raw lines (row_no in file order), or None."""
    folder = latest_complete(spark, root)
    if folder is None:
        return None
    # A quoted empty cell is an empty text and an unquoted one is NULL; the mark keeps them apart.
    raw = spark.read.options(**CACHE_CSV, multiLine=True, emptyValue=EMPTY_MARK).csv(f"{folder}/cache")
    raw = raw.select(*[F.when(F.col(c) == EMPTY_MARK, "").otherwise(F.col(c)).alias(c) for c in raw.columns])
    return raw.withColumn("row_no", F.monotonically_increasing_id())
