"""Counting neighbours in space without comparing all pairs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycatalog.session import checkpointed

AXES = ("x", "y", "z")
MARGIN = 1e-9  # relative; boxes this close to the radius are compared point by point


def neighbour_counts(points: DataFrame, radius: float, out: str = "neighbours", max_pairs: int = 10_000) -> DataFrame:
    """points (with coordinates x, y, z) plus the number of other rows within `radius` of each.

    Space is cut into cubes as wide as the radius, and each occupied cube is paired with the cubes
    around it.  A pair whose points are all within the radius is counted from the cubes' totals, and a
    pair that is wholly out of reach is dropped.  Of the rest, pairs with at most `max_pairs` point
    pairs are compared point by point, and larger ones are cut into halved cubes and tried again.  So a
    crowded field costs cubes, not pairs of its points.  Rows at one place count as one point with a weight.
    """
    sites = checkpointed(points.groupBy(*AXES).agg(F.count(F.lit(1)).alias("weight")))
    side = radius if radius > 0 else 1.0
    near = _surrounding(_cubes(sites, side))
    found = []
    while True:
        near = checkpointed(_within_reach(near, radius))
        inside = near.where("inside").groupBy("a.cube").agg(F.sum("b.weight").alias("n"))
        found.append(_with_cube(sites, side).join(inside, "cube").select(*AXES, "n"))
        small = F.col("a.sites") * F.col("b.sites") <= max_pairs
        found.append(_compared(sites, side, near.where(~F.col("inside") & small), radius))
        near = near.where(~F.col("inside") & ~small)
        if near.isEmpty():
            break
        side /= 2
        halves = _cubes(sites, side).withColumn("parent", F.transform("cube.at", lambda i: F.floor(i / 2)))
        a = halves.select(F.col("parent").alias("parent_a"), F.col("cube").alias("a"))
        b = halves.select(F.col("parent").alias("parent_b"), F.col("cube").alias("b"))
        near = (near.select(F.col("a.cube").alias("parent_a"), F.col("b.cube").alias("parent_b"))
                .join(a, "parent_a").join(b, "parent_b").select("a", "b"))
    total = reduce(DataFrame.unionByName, found).groupBy(*AXES).agg(F.sum("n").alias("_n"))
    return points.join(total, list(AXES)).withColumn(out, F.col("_n") - 1).drop("_n")


def _with_cube(sites: DataFrame, side: float) -> DataFrame:
    return sites.withColumn("cube", F.array(*[F.floor(F.col(c) / side) for c in AXES]))


def _cubes(sites: DataFrame, side: float) -> DataFrame:
    """One struct `cube` per occupied cube: place, bounds of its points, number of sites, total weight."""
    bounds = [f(c).alias(f"{f.__name__}_{c}") for c in AXES for f in (F.min, F.max)]
    totals = [F.count(F.lit(1)).alias("sites"), F.sum("weight").alias("weight")]
    grouped = _with_cube(sites, side).groupBy("cube").agg(*bounds, *totals)
    return grouped.select(F.struct(F.col("cube").alias("at"), *grouped.columns).alias("cube"))


def _surrounding(cubes: DataFrame) -> DataFrame:
    """Pairs (a, b) of occupied cubes that touch, each cube with itself included."""
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    around = cubes.select(F.col("cube").alias("a"))
    for i in range(3):
        around = around.withColumn("step", F.explode(steps)).withColumn(f"i{i}", F.col("a.at")[i] + F.col("step"))
    around = around.select("a", F.array("i0", "i1", "i2").alias("at"))
    return around.join(cubes.select(F.col("cube.at").alias("at"), F.col("cube").alias("b")), "at").select("a", "b")


def _within_reach(pairs: DataFrame, radius: float) -> DataFrame:
    """Pairs of cubes that may hold neighbours; `inside` tells that all their points are neighbours."""
    def square(c: Column) -> Column:
        return c * c

    def gap(c: str) -> Column:
        return F.greatest(F.lit(0.0), F.col(f"a.min_{c}") - F.col(f"b.max_{c}"), F.col(f"b.min_{c}") - F.col(f"a.max_{c}"))

    def span(c: str) -> Column:
        return F.greatest(F.col(f"a.max_{c}") - F.col(f"b.min_{c}"), F.col(f"b.max_{c}") - F.col(f"a.min_{c}"))

    nearest, farthest = sum(square(gap(c)) for c in AXES), sum(square(span(c)) for c in AXES)
    return (pairs.where(nearest <= radius * radius * (1 + MARGIN))
            .withColumn("inside", farthest <= radius * radius * (1 - MARGIN)))


def _compared(sites: DataFrame, side: float, pairs: DataFrame, radius: float) -> DataFrame:
    """Neighbours of each site found by comparing the points of the paired cubes."""
    placed = _with_cube(sites, side)
    a = placed.select(F.col("cube").alias("cube_a"), *AXES)
    b = placed.select(F.col("cube").alias("cube_b"), *[F.col(c).alias(f"{c}2") for c in AXES], "weight")
    squares = sum((F.col(c) - F.col(f"{c}2")) * (F.col(c) - F.col(f"{c}2")) for c in AXES)
    return (pairs.select(F.col("a.cube").alias("cube_a"), F.col("b.cube").alias("cube_b"))
            .join(a, "cube_a").join(b, "cube_b").where(F.sqrt(squares) <= radius)
            .groupBy(*AXES).agg(F.sum("weight").alias("n")))
