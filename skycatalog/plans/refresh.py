"""The full refresh: read, merge, label, build, check and publish.

Order of effects:
  1. the source columns are validated (no job runs); a required source that is
     unreadable or lacks columns is an error, an empty one stops the run;
  2. the merged rows and the labels are written once as a staging table in the
     output folder, since all five tables and the new cache read them; a lost
     executor then costs a re-read of those files, not a re-run of the merge and
     the page classification;
  3. the five tables are built from the staging table and written into a new
     snapshot version, which readers ignore until it is marked; stars are built from the
     written systems, and planets from the written stars;
  4. the planet-type and key checks run over the written files, so no table is
     computed twice; a failed check leaves the version unmarked;
  5. the version is marked complete, then the new type-cache version is written
     beside the old one, and the staging table of this run is removed.
A failure at any step leaves the previous snapshot current.  The next run reads the
delivered cache again and, with it, the answers kept with the newest cache version, so it
looks up no page twice, and a label corrected in the delivered cache counts at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycatalog.operators.relational import MissingColumnsError, missing_columns
from skycatalog.plans.build import CatalogBuild, InvalidPlanetTypeError, check_planet_type_enum
from skycatalog.plans.enrich import next_answers, write_type_cache_rows
from skycatalog.plans.quality import audit_table_keys
from skycatalog.schemas import CATALOG_REQUIRED, EXAMPLE_PAGE_BASE, STELLAR_REQUIRED, TABLE_ORDER
from skycatalog.sinks.snapshot import (
    mark_complete, new_version_name, read_answers, read_version, remove_own_folder, write_cache_version)
from skycatalog.sources.tables import Sources

RESULT_SCHEMA = "table_name string, row_count bigint"


class KeyViolationError(RuntimeError):
    """The built tables break a primary-key, unique, not-null or foreign-key rule."""


def validate_required(sources: Sources) -> None:
    for name, df, required in (("planet_catalog", sources.planet_catalog, CATALOG_REQUIRED),
                               ("stellar_hosts", sources.stellar_hosts, STELLAR_REQUIRED)):
        missing = missing_columns(df, required)
        if missing:
            raise MissingColumnsError(name, missing)


def run_full_refresh(sources: Sources, out_root: str, page_base: str | None = None,
                     limit: int | None = None) -> DataFrame:
    """Publish the five tables and a new cache version below out_root; return rows per table.

    out_root holds `snapshots/` and `type_cache/` version folders.  `limit` takes only the
    first catalog rows.
    """
    spark = sources.spark
    validate_required(sources)
    if sources.planet_catalog.isEmpty() or sources.stellar_hosts.isEmpty():
        return spark.createDataFrame([], RESULT_SCHEMA)

    build = CatalogBuild(sources, page_base or EXAMPLE_PAGE_BASE, limit, answers=read_answers(spark, f"{out_root}/type_cache"))
    staging = f"{out_root}/staging/{new_version_name()}"
    try:
        staged = stage_merged_and_labels(build, staging)
        # The cache comes first, so a run that fails later has lost no label.
        write_cache_version(write_type_cache_rows(staged.cache, staged.enrichment), f"{out_root}/type_cache",
                            next_answers(staged.answers, staged.enrichment))
        folder = f"{out_root}/snapshots/{new_version_name()}"
        staged.write_tables(folder, checked=False)
        written = read_version(spark, folder)
        invalid = check_planet_type_enum(written["planets"])
        if not invalid.isEmpty():
            raise InvalidPlanetTypeError("planets with a type outside the allowed labels: "
                                         + ", ".join(f"{r.pl_name}={r.planet_type}" for r in invalid.take(5)))
        if not audit_table_keys(written).isEmpty():
            raise KeyViolationError("built tables violate key rules; see audit_table_keys")
        mark_complete(spark, folder)
    finally:
        remove_own_folder(spark, staging)
    return published_counts(spark, folder)


def stage_merged_and_labels(build: CatalogBuild, staging: str) -> CatalogBuild:
    """Write the build's merged rows and labels below staging; a build that reads them back."""
    spark = build.spark
    build.merged.write.mode("errorifexists").parquet(f"{staging}/merged")
    build.enrichment.write.mode("errorifexists").parquet(f"{staging}/labels")
    return CatalogBuild(build.sources, build.page_base, build.catalog_limit, build.catalog_where,
                        build.lookups_from, merged=spark.read.parquet(f"{staging}/merged"),
                        enrichment=spark.read.parquet(f"{staging}/labels"), answers=build.answers)


def published_counts(spark: SparkSession, folder: str) -> DataFrame:
    parts = [spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in TABLE_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
