"""Streams give the batch results, and a restart neither loses nor doubles rows."""

from __future__ import annotations

import os
import tempfile

from skycatalog import jobs
from skycatalog.streaming import jobs as streams
from tests.compare import assert_rows_match


def same_rows(a, b):
    assert_rows_match(b.select(*a.columns).collect(), a.collect())


def test_star_averages_stream_equals_batch(spark, sample):
    same_rows(jobs.ingest_stellar_hosts(spark, sample), streams.stream_star_averages(spark, sample))


def test_page_stream_equals_batch_cache(spark, sample):
    same_rows(jobs.write_type_cache(spark, sample), streams.stream_planet_enrichment(spark, sample))


def test_edit_stream_equals_batch_edits(spark, sample):
    same_rows(jobs.apply_catalog_edits(spark, sample), streams.stream_catalog_edits(spark, sample))


def test_star_stream_resumes_without_double_counting(spark, sample):
    rows = spark.read.parquet(os.path.join(sample, "stellar_hosts.parquet"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = os.path.join(folder, "stellar_hosts.parquet")
    first, second = rows.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(os.path.join(table, "part=1"))
    streams.stream_star_averages(spark, folder, state)
    second.write.parquet(os.path.join(table, "part=2"))
    resumed = streams.stream_star_averages(spark, folder, state)
    again = streams.stream_star_averages(spark, folder, state)
    expected = jobs.ingest_stellar_hosts(spark, sample)
    same_rows(expected, resumed)
    same_rows(expected, again)


def test_a_late_edit_settles_a_collision(spark, sample, tmp_path):
    import shutil

    from pyspark.sql import functions as F

    folder = tmp_path / "sources"
    folder.mkdir()
    for table in os.listdir(sample):
        if table != "catalog_edits.parquet":
            shutil.copyfile(os.path.join(sample, table), folder / table)
    first, second = [r.pl_name for r in jobs.build_planets(spark, sample).orderBy("pl_name").limit(2).collect()]
    # Made-up edits: the rename arrives in the first run, the earlier delete that frees the name in the second.
    rows = [(2, "2024-02-02", "planet", "rename", first, second, ""), (1, "2024-01-01", "planet", "delete", second, None, "")]
    for row in rows:
        edit = spark.createDataFrame([row], "edit_id long, at string, target string, op string, name string, new_name string, reason string")
        (edit.select("edit_id", F.to_timestamp("at").alias("edited_at"), "target", "op", "name", "new_name", "reason")
         .coalesce(1).write.mode("append").parquet(str(folder / "catalog_edits.parquet")))
        after = {r.pl_name for r in streams.stream_catalog_edits(spark, str(folder), str(tmp_path / "state")).collect()}
        assert second in after and (first in after) == (row is rows[0])
    assert after == {r.pl_name for r in jobs.apply_catalog_edits(spark, str(folder)).collect()}
