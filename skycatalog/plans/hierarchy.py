"""Star-to-system hierarchy: following system links through other stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycatalog.operators.graph import follow_links


def resolve_root_systems(stars: DataFrame) -> DataFrame:
    """For each star, the outermost system name reached by following system_key through stars.

    A step goes from a star to its system_key when that is set and differs from
    the star's own name; the walk stops at a name that is not such a star, or
    before a name would repeat (cycle is then true).
    """
    starts = stars.select(F.col("star_name").alias("start")).where(F.col("start").isNotNull())
    links = (stars.where(F.col("system_key").isNotNull() & (F.col("system_key") != F.col("star_name")))
             .select(F.col("star_name").alias("src"), F.col("system_key").alias("dst")))
    walked = follow_links(starts, links)
    return walked.select(F.col("start").alias("star_name"), F.col("last").alias("root_system"), "depth", "cycle")
