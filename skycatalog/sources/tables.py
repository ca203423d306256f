"""Locating and reading the raw source tables.

A source folder holds one table per source, named as below: `<name>.csv`, a landed
CSV extract (a file or a folder of files), or else `<name>.parquet`.  CSV cells are
read as text, bound by header name (never by position), and typed by the ingest step.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from skycatalog.schemas import NA_TOKENS
from skycatalog.sinks.snapshot import path_exists

SOURCE_NAMES = ("planet_catalog", "stellar_hosts", "habitability_supplement",
                "type_cache", "planet_pages", "catalog_edits", "type_cache_later", "host_positions")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table: its CSV extract if there is one, or else the Parquet table."""
    extract = os.path.join(folder, f"{name}.csv")
    if path_exists(spark, extract):
        return read_csv_source(spark, extract)
    return spark.read.parquet(table_path(folder, name))


def read_optional(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read a source that a run may do without; None when it is absent or unreadable."""
    try:
        return read_table(spark, folder, name)
    except AnalysisException:
        return None


def read_csv_source(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed CSV extract as text cells, bound by header name.

    Doubled quotes are restored, and cells keep their white space and line breaks.  Empty cells and
    the usual spellings of a missing value become NULL.
    """
    cells = (spark.read.options(header=True, escape='"', inferSchema=False, multiLine=True, encoding="UTF-8",
                                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))
    return cells.select(*[F.when(~F.col(f"`{c}`").isin(*NA_TOKENS), F.col(f"`{c}`")).alias(c) for c in cells.columns])


@dataclass
class Sources:
    """The raw inputs of one run.  The supplement, cache, pages and edits are optional."""

    planet_catalog: DataFrame
    stellar_hosts: DataFrame
    habitability_supplement: DataFrame | None = None
    type_cache: DataFrame | None = None
    planet_pages: DataFrame | None = None
    catalog_edits: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.planet_catalog.sparkSession


def load_sources(spark: SparkSession, folder: str) -> Sources:
    """Open the source tables of a folder.  Missing required tables raise; optional ones are None."""
    return Sources(
        planet_catalog=read_table(spark, folder, "planet_catalog"),
        stellar_hosts=read_table(spark, folder, "stellar_hosts"),
        habitability_supplement=read_optional(spark, folder, "habitability_supplement"),
        type_cache=read_optional(spark, folder, "type_cache"),
        planet_pages=read_optional(spark, folder, "planet_pages"),
        catalog_edits=read_optional(spark, folder, "catalog_edits"),
    )
