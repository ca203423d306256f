"""Readers of the raw catalog sources into their working shapes.

Each `ingest_*` function takes the raw DataFrame (as landed, Parquet or CSV) and
returns the working table: selected by column name, renamed, typed, with the
sources' missing-value spellings turned into NULL.  No function here collects.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skycatalog.operators.relational import (
    column_or_null, last_per_key, missing_columns, null_nan, require_columns)
from skycatalog.schemas import (
    CACHE_REQUIRED, CACHE_SCHEMA, CATALOG_COLUMNS, CATALOG_REQUIRED, NA_TOKENS, NUMBER_PATTERN,
    STELLAR_MEASURES, SUPPLEMENT_NUMBER_COLUMNS, SUPPLEMENT_REQUIRED, SUPPLEMENT_SCHEMA,
    SUPPLEMENT_TEXT_COLUMNS, UNKNOWN)

log = logging.getLogger(__name__)

DOUBLE = T.DoubleType()


def _row_no(df: DataFrame):
    """The row position column, or a generated one in file order when the input has none."""
    if "row_no" in df.columns:
        return F.col("row_no").cast(T.LongType())
    return F.monotonically_increasing_id()


def _as_number(df: DataFrame, name: str):
    """A double column: numeric input cast, text input parsed; NaN becomes NULL."""
    if name not in df.columns:
        return F.lit(None).cast(DOUBLE)
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        text = F.col(name)
        parsed = F.when(text.rlike(NUMBER_PATTERN), text.cast(DOUBLE))
        return null_nan(F.when(~text.isin(*NA_TOKENS), parsed))
    return null_nan(F.col(name).cast(DOUBLE))


def _as_year(df: DataFrame, name: str):
    """Integer year; text like '2020.0' is read through a double."""
    if name not in df.columns:
        return F.lit(None).cast(T.IntegerType())
    if isinstance(df.schema[name].dataType, (T.IntegerType, T.LongType, T.ShortType)):
        return F.col(name).cast(T.IntegerType())
    return _as_number(df, name).cast(T.IntegerType())


def ingest_planet_catalog(raw: DataFrame) -> DataFrame:
    """One row per catalog row: row_no plus the ten archive columns renamed, NaN as NULL.

    Raises MissingColumnsError when hostname or pl_name is absent; other absent
    columns come out NULL.
    """
    require_columns(raw, CATALOG_REQUIRED, "planet_catalog")
    cols = [_row_no(raw).alias("row_no")]
    for src, dst in CATALOG_COLUMNS.items():
        if src in ("hostname", "pl_name"):
            cols.append(F.col(src).cast(T.StringType()).alias(dst))
        elif src == "disc_year":
            cols.append(_as_year(raw, src).alias(dst))
        else:
            cols.append(_as_number(raw, src).alias(dst))
    return raw.select(*cols)


def first_n_rows(catalog: DataFrame, n: int | None) -> DataFrame:
    """The n catalog rows with the smallest row_no; all rows when n is None, 0 or negative."""
    if n is None or n <= 0:
        return catalog
    return catalog.orderBy("row_no").limit(n)


def ingest_stellar_hosts(raw: DataFrame) -> DataFrame:
    """One averaged row per (sy_name, hostname): means of the non-NULL, non-NaN values.

    A NULL sy_name forms its own group; repeated deliveries count each time.  The
    averaging is a grouped aggregate with map-side partial sums, so a star with a
    large share of all measurement rows is combined before the shuffle.
    """
    require_columns(raw, ("hostname", "sy_name"), "stellar_hosts")
    means = [F.avg(_as_number(raw, c)).alias(c) for c in STELLAR_MEASURES]
    return (raw.groupBy(F.col("sy_name").cast(T.StringType()).alias("system_key"),
                        F.col("hostname").cast(T.StringType()).alias("star_name"))
            .agg(*means))


def supplement_is_usable(raw: DataFrame | None) -> bool:
    """True when the supplement has all ten used columns (no job runs)."""
    return raw is not None and not missing_columns(raw, SUPPLEMENT_REQUIRED)


def ingest_supplement(raw: DataFrame | None, spark: SparkSession | None = None) -> DataFrame:
    """Typed supplement rows; an input missing one of the ten columns is reported and gives an empty table."""
    if not supplement_is_usable(raw):
        if raw is not None:
            log.warning("the supplement is left out, since it lacks %s", ", ".join(missing_columns(raw, SUPPLEMENT_REQUIRED)))
        session = spark or SparkSession.getActiveSession()
        return session.createDataFrame([], SUPPLEMENT_SCHEMA)
    cols = [_row_no(raw).alias("row_no")]
    for src, dst in SUPPLEMENT_TEXT_COLUMNS.items():
        text = F.col(src).cast(T.StringType())
        cols.append(F.when(~text.isin(*NA_TOKENS), text).alias(dst))
    for src, dst in SUPPLEMENT_NUMBER_COLUMNS.items():
        cols.append(_as_number(raw, src).alias(dst))
    return raw.select(*cols)


def cache_is_usable(raw: DataFrame | None) -> bool:
    return raw is not None and not missing_columns(raw, CACHE_REQUIRED)


def ingest_type_cache(raw: DataFrame | None, spark: SparkSession | None = None) -> DataFrame:
    """One label per exact pl_name: the label of its last line (greatest row_no), NULL as 'Unknown'.

    A cache without pl_name or planet_type counts as empty.
    """
    if not cache_is_usable(raw):
        session = spark or SparkSession.getActiveSession()
        return session.createDataFrame([], CACHE_SCHEMA)
    lines = raw.select(_row_no(raw).alias("row_no"),
                       F.col("pl_name").cast(T.StringType()).alias("pl_name"),
                       F.col("planet_type").cast(T.StringType()).alias("planet_type"))
    last = last_per_key(lines.where(F.col("pl_name").isNotNull()), ["pl_name"], ["row_no"], ["planet_type"])
    return last.select("pl_name", F.coalesce(F.col("planet_type"), F.lit(UNKNOWN)).alias("planet_type"))


def pages_table(raw: DataFrame) -> DataFrame:
    """Fetched pages with the columns the classifier reads; fetched_at NULL when absent."""
    require_columns(raw, ("url", "status", "html"), "planet_pages")
    return raw.select(F.col("url").cast(T.StringType()), F.col("status").cast(T.IntegerType()),
                      F.col("html").cast(T.StringType()),
                      column_or_null(raw, "fetched_at", T.TimestampType()).alias("fetched_at"))
