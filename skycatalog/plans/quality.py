"""Data-quality jobs: source status, key audits, load metrics and drop reports.

All of them are ordinary lazy DataFrames: single-row aggregates are unioned into
one result, so a report is one Spark job and nothing is collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skycatalog.operators.relational import missing_columns
from skycatalog.plans.build import CatalogBuild, first_planet_rows
from skycatalog.schemas import (
    CACHE_REQUIRED, CATALOG_REQUIRED, PAGES_REQUIRED, STELLAR_REQUIRED,
    SUPPLEMENT_REQUIRED, UNKNOWN)
from skycatalog.sources.ingest import _as_number
from skycatalog.sources.tables import Sources

SOURCE_REQUIREMENTS = (
    ("planet_catalog", CATALOG_REQUIRED),
    ("stellar_hosts", STELLAR_REQUIRED),
    ("habitability_supplement", SUPPLEMENT_REQUIRED),
    ("type_cache", CACHE_REQUIRED),
    ("planet_pages", PAGES_REQUIRED),
)
STATUS_SCHEMA = "source string, rows bigint, missing_columns array<string>, status string"


def _status_row(df: DataFrame, source: str, missing: list[str]) -> DataFrame:
    missing_col = F.array(*[F.lit(m) for m in missing]).cast(T.ArrayType(T.StringType()))
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    status = (F.when(F.size(missing_col) > 0, F.lit("invalid"))
              .when(F.col("rows") == 0, F.lit("empty")).otherwise(F.lit("ok")))
    return rows.select(F.lit(source).alias("source"), "rows", missing_col.alias("missing_columns"),
                       status.alias("status"))


def source_status(sources: Sources) -> DataFrame:
    """Per source: row count, sorted missing required columns, and ok / empty / invalid."""
    spark = sources.spark
    parts = []
    for name, required in SOURCE_REQUIREMENTS:
        df = getattr(sources, name)
        if df is None:
            parts.append(spark.createDataFrame([(name, 0, sorted(required), "invalid")], STATUS_SCHEMA))
        else:
            parts.append(_status_row(df, name, missing_columns(df, required)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _violations(df: DataFrame, table: str, column: str) -> DataFrame:
    """null_key and duplicate violations of a key column."""
    nulls = (df.where(F.col(column).isNull()).agg(F.count(F.lit(1)).alias("occurrences"))
             .where(F.col("occurrences") > 0)
             .select(F.lit(table).alias("table_name"), F.lit("null_key").alias("rule"),
                     F.lit(column).alias("column_name"), F.lit(None).cast("string").alias("value"), "occurrences"))
    dups = (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.lit("duplicate").alias("rule"),
                    F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value"), "occurrences"))
    return nulls.unionByName(dups)


def _orphans(child: DataFrame, table: str, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    refs = child.where(F.col(fk).isNotNull()).select(F.col(fk).alias("_ref"))
    missing = refs.join(parent.select(F.col(pk).alias("_ref")), "_ref", "left_anti")
    return (missing.groupBy("_ref").agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(table).alias("table_name"), F.lit("missing_parent").alias("rule"),
                    F.lit(fk).alias("column_name"), F.col("_ref").cast("string").alias("value"), "occurrences"))


def audit_table_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key, unique, not-null and foreign-key violations of the five tables (empty when clean)."""
    m, f = tables["detection_methods"], tables["discovery_facilities"]
    sy, st, p = tables["systems"], tables["stars"], tables["planets"]
    parts = [
        _violations(m, "detection_methods", "method_id"), _violations(m, "detection_methods", "method_name"),
        _violations(f, "discovery_facilities", "facility_id"),
        _violations(f, "discovery_facilities", "facility_name"),
        _violations(sy, "systems", "system_key"), _violations(st, "stars", "star_name"),
        _violations(p, "planets", "pl_name"),
        _orphans(st, "stars", "system_key", sy, "system_key"),
        _orphans(p, "planets", "star_name", st, "star_name"),
        _orphans(p, "planets", "method_id", m, "method_id"),
        _orphans(p, "planets", "facility_id", f, "facility_id"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def stars_dropped(build: CatalogBuild) -> DataFrame:
    """Averaged star rows whose system_key is NULL or not a stored system."""
    return build.star_rows.join(build.systems.select("system_key"), "system_key", "left_anti")


def planets_dropped(build: CatalogBuild) -> DataFrame:
    """First-per-name merged rows whose star is NULL or not stored."""
    return first_planet_rows(build.merged).join(build.stars.select("star_name"), "star_name", "left_anti")


def dropped_rows_report(build: CatalogBuild) -> DataFrame:
    stars = stars_dropped(build).select(
        F.lit("star").alias("entity"), F.col("star_name").alias("name"), F.col("system_key").alias("parent"),
        F.lit("unknown_system").alias("reason"))
    planets = planets_dropped(build).select(
        F.lit("planet").alias("entity"), F.col("pl_name").alias("name"), F.col("star_name").alias("parent"),
        F.lit("unknown_star").alias("reason"))
    return stars.unionByName(planets)


def _count_metric(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast(T.LongType()).alias("value")).select(F.lit(name).alias("metric"), "value")


def load_metrics(build: CatalogBuild) -> DataFrame:
    """Counts of what a refresh read, merged, looked up, dropped and stored, one row per metric."""
    labels = build.labels
    rows_known = build.merged.select("pl_name").join(
        labels.where(F.col("planet_type") != UNKNOWN).select("pl_name"), "pl_name")
    parts = [
        _count_metric(build.catalog, "catalog_rows"),
        _count_metric(build.supplement, "supplement_rows"),
        _count_metric(build.star_rows, "star_groups"),
        _count_metric(build.merged, "merged_rows"),
        _count_metric(labels, "distinct_names"),
        _count_metric(labels.where(~F.col("from_cache")), "cache_misses"),
        _count_metric(labels.where(~F.col("from_cache") & (F.col("planet_type") != UNKNOWN)), "new_known_types"),
        _count_metric(rows_known, "rows_known_type"),
        _count_metric(build.detection_methods, "methods"),
        _count_metric(build.discovery_facilities, "facilities"),
        _count_metric(build.systems, "systems"),
        _count_metric(build.stars, "stars"),
        _count_metric(build.typed_planets, "planets"),
        _count_metric(stars_dropped(build), "stars_dropped_unknown_system"),
        _count_metric(planets_dropped(build), "planets_dropped_unknown_star"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def star_measurement_spread(raw_stellar: DataFrame) -> DataFrame:
    """Per (sy_name, hostname): rows, value counts, ranges and sample stddev of temperature."""
    teff, lum = _as_number(raw_stellar, "st_teff"), _as_number(raw_stellar, "st_lum")
    vals = raw_stellar.select(F.col("sy_name").alias("system_key"), F.col("hostname").alias("star_name"),
                              teff.alias("t"), lum.alias("l"))
    return vals.groupBy("system_key", "star_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count("t").alias("teff_values"), F.count("l").alias("lum_values"),
        F.min("t").alias("teff_min"), F.max("t").alias("teff_max"), F.stddev_samp("t").alias("teff_stddev"),
        F.min("l").alias("lum_min"), F.max("l").alias("lum_max"))


def catalog_duplicate_names(catalog: DataFrame) -> DataFrame:
    """Planet names on two or more catalog rows, with the first row (the one a load keeps)."""
    named = catalog.where(F.col("pl_name").isNotNull())
    return (named.groupBy("pl_name").agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.struct("row_no", "hostname")).alias("_first"),
        F.count_distinct("hostname").alias("hostnames"))
        .where(F.col("rows") >= 2)
        .select("pl_name", "rows", F.col("_first.row_no").alias("kept_row_no"),
                F.col("_first.hostname").alias("kept_hostname"), "hostnames"))
