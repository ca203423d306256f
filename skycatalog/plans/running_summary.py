"""A discovery summary that is kept up to date from what changed between two snapshots.

The stored summary has, per detection method and facility, the number of planets and the sum and count behind
each average.  Sums are decimals, so taking a planet out again leaves no rounding error.  Planets whose own
row, star or system changed are taken out with their old values and put in with their new ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycatalog.plans.details import AXIS, with_lookup_names, with_star_and_system

GROUP = ("method_name", "facility_name")
AVERAGES = {"average_esi": "esi", "average_sma_au": AXIS, "average_distance_pc": "distance_pc"}
SUM_TYPE = "decimal(38,16)"


def _contributions(tables: dict[str, DataFrame], planets: DataFrame) -> DataFrame:
    """What each planet adds to its group: its method and facility, ESI, axis and system distance."""
    named = with_lookup_names(planets, tables["detection_methods"], tables["discovery_facilities"])
    joined = with_star_and_system(named.select("pl_name", "star_name", *GROUP, "esi", AXIS), tables["stars"], tables["systems"],
                                  [], ["distance_pc"])
    return joined.select(*GROUP, *[F.col(c).cast("double").cast(SUM_TYPE).alias(c) for c in AVERAGES.values()])


def _summed(contributions: DataFrame, sign: int = 1) -> DataFrame:
    sums = [F.sum(F.col(c) * sign).cast(SUM_TYPE).alias(f"{c}_sum") for c in AVERAGES.values()]
    counts = [(F.count(c) * sign).alias(f"{c}_n") for c in AVERAGES.values()]
    return contributions.groupBy(*GROUP).agg((F.count(F.lit(1)) * sign).alias("planets"), *sums, *counts)


def summary_state(tables: dict[str, DataFrame]) -> DataFrame:
    """The stored summary of a snapshot, counted from its tables."""
    return _summed(_contributions(tables, tables["planets"]))


def _changed_planets(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Names of planets that may add something else than before."""
    def differing(table: str, key: str, *columns: str) -> DataFrame:
        a, b = [t[table].select(key, F.struct(*columns).alias(side)) for t, side in ((old, "a"), (new, "b"))]
        return a.join(b, key, "full").where(~F.col("a").eqNullSafe(F.col("b"))).select(key)

    def named(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return {"planets": with_lookup_names(tables["planets"], tables["detection_methods"], tables["discovery_facilities"])}

    systems = differing("systems", "system_key", "distance_pc")
    moved = reduce(DataFrame.unionByName, [t["stars"].join(systems, "system_key", "left_semi").select("star_name") for t in (old, new)])
    stars = moved.unionByName(differing("stars", "star_name", "system_key")).distinct()
    reached = [t["planets"].join(stars, "star_name", "left_semi").select("pl_name") for t in (old, new)]
    old, new = named(old), named(new)
    own = differing("planets", "pl_name", "star_name", *GROUP, "esi", AXIS)
    return reduce(DataFrame.unionByName, [own, *reached]).distinct()


def updated_state(state: DataFrame, old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """The stored summary of the old snapshot brought up to the new one; emptied groups stay with 0 planets."""
    changed = _changed_planets(old, new)
    out, into = [_summed(_contributions(t, t["planets"].join(changed, "pl_name", "left_semi")), sign)
                 for t, sign in ((old, -1), (new, 1))]
    values = [c for c in state.columns if c not in GROUP]
    return (state.unionByName(out).unionByName(into).groupBy(*GROUP)
            .agg(*[F.sum(c).cast(state.schema[c].dataType).alias(c) for c in values]))


def update_discovery_summary(before: DataFrame, after: DataFrame) -> DataFrame:
    """The summary of the updated state, with each group's earlier number of planets."""
    # Groups have NULL names too, so they are paired by grouping and not by a join.
    both = after.withColumn("previous_planets", F.lit(0).cast("long")).unionByName(
        before.select(*GROUP, F.col("planets").alias("previous_planets")), allowMissingColumns=True)
    # A group has one row in the later state.
    parts = {out: (F.sum(f"{c}_sum").cast("double"), F.sum(f"{c}_n")) for out, c in AVERAGES.items()}
    return both.groupBy(*GROUP).agg(
        F.coalesce(F.sum("planets"), F.lit(0)).alias("number_of_planets"), F.sum("previous_planets").alias("previous_planets"),
        *[F.when(n > 0, total / n).alias(out) for out, (total, n) in parts.items()])
