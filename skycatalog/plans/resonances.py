"""Neighbouring planets whose periods stand in a ratio of small whole numbers, and the chains they form."""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LARGEST = 6
TOLERANCE = 0.01
RATIOS = [(p, q) for p in range(2, LARGEST + 1) for q in range(1, p) if gcd(p, q) == 1]


def orbital_resonances(planets: DataFrame) -> DataFrame:
    """One row per pair of neighbours, by period, whose period ratio is within 1% of p/q with q < p <= 6.

    chain_planets counts the planets of the longest unbroken run of resonant neighbours around the pair.
    Planets without a star or a positive period are passed over.
    """
    period = F.col("orbital_period_days").cast("double")
    by_period = Window.partitionBy("star_name").orderBy("_period", "pl_name")
    ordered = (planets.where(F.col("star_name").isNotNull() & (period > 0) & (period < float("inf")))
               .select("star_name", "pl_name", period.alias("_period"))
               .withColumn("_place", F.row_number().over(by_period))
               .withColumn("outer_planet", F.lead("pl_name").over(by_period))
               .withColumn("period_ratio", F.lead("_period").over(by_period) / F.col("_period")))
    fitting = F.coalesce(*[F.when(F.abs(F.col("period_ratio") - p / q) <= TOLERANCE * p / q,
                                  F.struct(F.lit(p).alias("p"), F.lit(q).alias("q"))) for p, q in RATIOS])
    pairs = ordered.withColumn("_fit", fitting).where(F.col("_fit").isNotNull())
    # Within an unbroken run, the place of a pair and its number among all pairs rise together.
    run = F.col("_place") - F.row_number().over(Window.partitionBy("star_name").orderBy("_place"))
    chained = pairs.withColumn("_run", run).withColumn(
        "chain_planets", (F.count(F.lit(1)).over(Window.partitionBy("star_name", "_run")) + 1).cast("int"))
    return chained.select("star_name", F.col("pl_name").alias("inner_planet"), "outer_planet", "period_ratio",
                          F.col("_fit.p").alias("p"), F.col("_fit.q").alias("q"), "chain_planets")
