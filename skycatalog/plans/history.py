"""The history of the published planets over many refreshes.

A refresh at some time sees the catalog rows and the edits from before that time.  Instead of building the
tables once per refresh, the history is built once, with the number of the refresh as a time:

  * a catalog row arrives at the first refresh after its last update, and a planet is stored with its first
    row among those that have arrived;
  * a star is stored as soon as one of its systems has a planet row, and loses its planets when it is deleted;
  * the few planets that edits name are followed refresh by refresh, all refreshes in one replay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycatalog.functions.names import visualization_url
from skycatalog.operators.intervals import first_so_far, merge_periods, valid_at
from skycatalog.plans.build import CatalogBuild, label_planets, stored_planet_columns
from skycatalog.plans.edits import distinct_edits, planet_edit_outcomes
from skycatalog.plans.merge import MERGE_ORDER
from skycatalog.session import checkpointed

MONTHLY = [f"{2026 + m // 12}-{m % 12 + 1:02d}-01 00:00:00" for m in range(13)]  # January 2026 to January 2027
SEPARATOR = "\x1f"  # between the number of a refresh and a name


def _arrival(time: Column, refreshes: Column) -> Column:
    """Number of the first refresh after a time, counted from 0."""
    return F.size(F.filter(refreshes, lambda t: t <= time.cast("timestamp")))


def planet_history(build: CatalogBuild, edits: DataFrame, refreshes: Sequence[str] = MONTHLY) -> DataFrame:
    """One row per planet name and unbroken run of refreshes that publish it alike, with valid_from and valid_to.

    Methods and facilities are given by name.  A rename onto the name of another current planet is an error,
    as it is in the refresh that meets it.
    """
    times = F.array(*[F.to_timestamp(F.lit(t)) for t in sorted(refreshes)])
    last = len(refreshes)
    versions = checkpointed(_built_versions(build, times, last))
    edits = distinct_edits(edits).withColumn("_since", _arrival(F.col("edited_at"), times)).where(F.col("_since") < last)
    edited = _without_deleted_stars(versions, edits)
    touched = edits.where("target = 'planet'").select(F.explode(F.array("name", "new_name")).alias("pl_name")).where("pl_name is not null").distinct()
    followed = _followed(edited.join(touched, "pl_name", "left_semi"), edits, last)
    periods = merge_periods(edited.join(touched, "pl_name", "left_anti").unionByName(followed), "pl_name", "_from", "_to")
    rest = [c for c in periods.columns if c not in ("pl_name", "_from", "_to")]
    return periods.select("pl_name", F.get(times, F.col("_from")).alias("valid_from"), F.get(times, F.col("_to")).alias("valid_to"), *rest)


def _built_versions(build: CatalogBuild, times: Column, last: int) -> DataFrame:
    """Planets as built, with the refreshes [_from, _to) that store each version."""
    arrivals = build.sources.planet_catalog.select("row_no", _arrival(F.col("rowupdate"), times).alias("_arrival")).where(F.col("_arrival") < last)
    merged = build.merged.join(arrivals, "row_no")
    hosts = merged.groupBy(F.col("star_name_api").alias("system_key")).agg(F.min("_arrival").alias("_stored"))
    stars = build.star_rows.select("star_name", "system_key").join(hosts, "system_key").groupBy("star_name").agg(F.min("_stored").alias("_stored"))
    named = merged.where(F.col("pl_name").isNotNull()).withColumnRenamed("star_name_api", "star_name")
    versions = first_so_far(named, "pl_name", "_arrival", MERGE_ORDER, "_from", "_to").join(stars, "star_name")
    kept = (versions.withColumn("_from", F.greatest("_from", "_stored")).withColumn("_to", F.coalesce("_to", F.lit(last)))
            .where("_from < _to"))
    return label_planets(stored_planet_columns(kept, "_from", "_to"), build.labels)


def _without_deleted_stars(versions: DataFrame, edits: DataFrame) -> DataFrame:
    """Versions cut where their star is deleted; from then on they have no star."""
    gone = (edits.where("target = 'star' and op = 'delete'").groupBy(F.col("name").alias("star_name"))
            .agg(F.min("_since").alias("_gone")))
    joined = versions.join(gone, "star_name", "left")
    with_star = joined.withColumn("_to", F.least("_to", "_gone"))
    without = joined.where("_gone is not null").withColumn("_from", F.greatest("_from", "_gone")).withColumn("star_name", F.lit(None).cast("string"))
    return with_star.unionByName(without).where("_from < _to").select(*versions.columns)


def _followed(versions: DataFrame, edits: DataFrame, last: int) -> DataFrame:
    """Versions of planets that edits name, one per refresh, after the edits from before that refresh."""
    def at_refresh(refresh: str, name: str) -> Column:
        return F.concat(F.col(refresh).cast("string"), F.lit(SEPARATOR), F.col(name))

    each = versions.withColumn("_at", F.explode(F.expr("sequence(_from, _to - 1)"))).withColumn("_name", at_refresh("_at", "pl_name"))
    # Every refresh replays its edits on names of its own, so one replay serves all of them.
    replayed = (edits.where("target = 'planet'").withColumn("_at", F.explode(F.sequence(F.col("_since"), F.lit(last - 1))))
                .withColumn("edit_id", F.col("edit_id") * last + F.col("_at"))
                .withColumn("name", at_refresh("_at", "name")).withColumn("new_name", at_refresh("_at", "new_name")))
    outcomes = planet_edit_outcomes(each.select(F.col("_name").alias("pl_name")), replayed)
    after = each.join(outcomes, F.col("_name") == F.col("orig_name"), "left").where("deleted is null or not deleted")
    final = F.coalesce(F.expr(f"substring(final_name, locate('{SEPARATOR}', final_name) + 1)"), F.col("pl_name"))
    columns = {"pl_name": final, "visualization_url": visualization_url(final), "_from": F.col("_at"), "_to": F.col("_at") + 1}
    return after.select(*[columns.get(c, F.col(c)).alias(c) for c in versions.columns])


def planets_at(history: DataFrame, time: str) -> DataFrame:
    """The planets that were published at a time, rebuilt from the history."""
    return valid_at(history, "valid_from", "valid_to", F.to_timestamp(F.lit(time))).drop("valid_from", "valid_to")
