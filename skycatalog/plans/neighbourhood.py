"""How crowded the space around each stored system is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycatalog.functions.astro import PARSEC_TO_LIGHT_YEARS
from skycatalog.operators.nearest import nearest_neighbours
from skycatalog.operators.spatial import neighbour_counts
from skycatalog.session import checkpointed


def placed_systems(systems: DataFrame, positions: DataFrame) -> DataFrame:
    """Systems with a direction and a distance, and their place in light years: system_key, x, y, z."""
    where = positions.select(F.col("hostname").alias("system_key"), F.radians("ra").alias("ra"),
                             F.radians("dec").alias("dec"))
    ly = F.col("distance_pc").cast("double") * PARSEC_TO_LIGHT_YEARS
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("ra", "dec")]
    return (systems.select("system_key", "distance_pc").join(where, "system_key")
              .where(known[0] & known[1] & (F.col("distance_pc") > 0))
              .select("system_key", (ly * F.cos("dec") * F.cos("ra")).alias("x"),
                      (ly * F.cos("dec") * F.sin("ra")).alias("y"), (ly * F.sin("dec")).alias("z")))


def star_neighbourhood_counts(systems: DataFrame, positions: DataFrame, radius_ly: float = 10.0) -> DataFrame:
    """Other systems within radius_ly of each system; NULL for a system without direction or distance."""
    counted = neighbour_counts(placed_systems(systems, positions), radius_ly).select("system_key", "neighbours")
    return systems.select("system_key").join(counted, "system_key", "left")


def nearest_neighbour_systems(systems: DataFrame, positions: DataFrame, k: int = 5) -> DataFrame:
    """The k systems nearest to each placed system, however far away, with their distance in light years."""
    placed = checkpointed(placed_systems(systems, positions))
    found = nearest_neighbours(placed, "system_key", k)
    return found.select("system_key", "rank", F.col("neighbour").alias("neighbour_key"), F.col("distance").alias("distance_ly"))
