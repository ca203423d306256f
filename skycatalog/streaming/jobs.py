"""Structured Streaming versions of the catalog's incremental jobs.

Each job reads one source table as a file stream and keeps its result current:

* star averages: a streaming aggregation of per-star sums and counts, state in
  the checkpoint, the full result rewritten per micro-batch;
* page enrichment: each micro-batch's pages are reduced to their latest fetch per
  address, classified, and written as one update folder; the cache is the old
  cache plus, per uncached name, the update with the greatest fetched_at;
* catalog edits: each micro-batch's edits are logged, then the edits so far are
  replayed over the built tables and published as a new snapshot.

Progress lives in a state folder (offsets, commits, aggregation state).  Every
sink write is keyed by the micro-batch id and overwrites that batch's folder, so
a batch replayed after a failure replaces its own output: no row is lost or
counted twice across restarts.
"""

from __future__ import annotations

import logging

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycatalog.operators.relational import last_per_key
from skycatalog.plans import edits as edit_plans
from skycatalog.plans.build import CatalogBuild
from skycatalog.plans.enrich import ANSWERED_STATUSES, classify_fetches, unsorted_worklist
from skycatalog.schemas import STELLAR_MEASURES
from skycatalog.session import scratch_path
from skycatalog.sinks.snapshot import latest_complete, path_exists, publish_tables
from skycatalog.sources.ingest import _as_number
from skycatalog.sources.tables import load_sources, table_path

log = logging.getLogger(__name__)


def _stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream a table's files: a folder of part files, or one file picked out of the source folder."""
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batches(spark: SparkSession, root: str) -> DataFrame | None:
    return spark.read.parquet(root) if path_exists(spark, root) else None


# Star averages ----------------------------------------------------------------------------

def star_average_sums(rows: DataFrame) -> DataFrame:
    """Per (sy_name, hostname): sum and count of the valid values of each measure."""
    aggs = []
    for c in STELLAR_MEASURES:
        v = _as_number(rows, c)
        aggs += [F.sum(v).alias(f"{c}_sum"), F.count(v).alias(f"{c}_n")]
    return rows.groupBy(F.col("sy_name").alias("system_key"), F.col("hostname").alias("star_name")).agg(*aggs)


def stream_star_averages(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """Run the star-averages stream over all available rows; return the current averages."""
    root = state_root or scratch_path(spark, "stream-stars")
    sums = star_average_sums(_stream(spark, folder, "stellar_hosts"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/sums/batch={batch_id}")

    _run(sums.writeStream.outputMode("complete").foreachBatch(write), f"{root}/checkpoint")
    return star_averages_from(spark, root)


def star_averages_from(spark: SparkSession, root: str) -> DataFrame:
    """Averages from the newest complete-mode output of the stream."""
    batches = _batches(spark, f"{root}/sums")
    newest = batches.agg(F.max("batch")).first()[0]
    latest = batches.where(F.col("batch") == newest)
    return latest.select("system_key", "star_name", *[
        F.when(F.col(f"{c}_n") > 0, F.col(f"{c}_sum") / F.col(f"{c}_n")).alias(c) for c in STELLAR_MEASURES])


# Page enrichment --------------------------------------------------------------------------

def stream_planet_enrichment(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """Run the page stream over all available fetches; return the current type cache."""
    root = state_root or scratch_path(spark, "stream-pages")
    build = CatalogBuild(load_sources(spark, folder))
    worklist = unsorted_worklist(build.catalog, build.cache, build.page_base)
    pages = _stream(spark, folder, "planet_pages").select("url", "status", "html", "fetched_at")

    def write(batch: DataFrame, batch_id: int) -> None:
        wanted = batch.join(worklist.select("url").distinct(), "url", "left_semi")
        latest = last_per_key(wanted, ["url"], ["fetched_at"], ["fetched_at", "status", "html"])
        judged = classify_fetches(latest.select("url", "status", "html")).join(
            latest.select("url", "fetched_at"), "url")
        (judged.select("url", "fetched_at", "status", "planet_type")
         .write.mode("overwrite").parquet(f"{root}/updates/batch={batch_id}"))

    _run(pages.writeStream.foreachBatch(write), f"{root}/checkpoint")
    return cache_from_updates(spark, root, build.cache, worklist)


def cache_from_updates(spark: SparkSession, root: str, cache: DataFrame, worklist: DataFrame) -> DataFrame:
    """Old cache entries plus, per uncached name, its newest answered update."""
    updates = _batches(spark, f"{root}/updates")
    if updates is None:
        return cache.select("pl_name", "planet_type")
    newest = last_per_key(updates, ["url"], ["fetched_at", "batch"], ["status", "planet_type"])
    answered = newest.where(F.col("status").isin(*ANSWERED_STATUSES))
    added = worklist.join(answered, "url").select("pl_name", "planet_type")
    return cache.select("pl_name", "planet_type").unionByName(added)


# Catalog edits ----------------------------------------------------------------------------

def stream_catalog_edits(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """Run the edit stream over all available edits; return the planets after them.

    Every batch replays all edits so far in time order.  While they collide, the last good snapshot
    stays and a warning is logged.
    """
    root = state_root or scratch_path(spark, "stream-edits")
    build = CatalogBuild(load_sources(spark, folder))
    feed = _stream(spark, folder, "catalog_edits")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates(["edit_id"]).write.mode("overwrite").parquet(f"{root}/edits/batch={batch_id}")
        logged = spark.read.parquet(f"{root}/edits").drop("batch")
        after = edit_plans.apply_catalog_edits(build.systems, build.stars, build.planets, logged,
                                               planet_names=build.named_planets.select("pl_name"))
        try:
            publish_tables({**build.tables(), **after}, f"{root}/snapshots")
        except PySparkException as error:
            # An earlier edit may still arrive and free the name; the log keeps all edits until then.
            if edit_plans.COLLISION_MESSAGE not in str(error):
                raise
            log.warning("edits of batch %s are kept back: %s", batch_id, edit_plans.COLLISION_MESSAGE)

    _run(feed.writeStream.foreachBatch(write), f"{root}/checkpoint")
    snapshot = latest_complete(spark, f"{root}/snapshots")
    if snapshot is None:
        return build.planets
    return spark.read.parquet(f"{snapshot}/planets")
