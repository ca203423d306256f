"""Mixing of sources to target weights by budgets on a tree.

The columns in `levels`, for instance domain, language and source, form a tree whose leaves hold the
documents.  A token budget starts at the root and is split among the children of each node in
proportion to their weights.  A child that has too few tokens gets what it has, and its siblings share
the rest; only a node whose whole subtree is exhausted passes a shortage up.  Each leaf then spends its
budget on epochs: whole passes over its documents, and a prefix of one more pass in an order seeded by
the number of that pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skycatalog.llm.common import broadcast_if_below, running_totals, text_or_empty
from skycatalog.session import checkpointed

SEED = 17


def count_tokens() -> Column:
    """Words separated by white space; a text without any counts as one, so that no row is free."""
    return F.greatest(F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(1))


def _weight(level: str, weights: Mapping[str, float], other: float = 1.0) -> Column:
    value = F.lit(other)
    for name, w in weights.items():
        value = F.when(F.col(level) == name, F.lit(float(w))).otherwise(value)
    return value


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                 budget: float, max_epochs: int) -> DataFrame:
    """Splits `budget` tokens down the tree; adds `budget` to the leaves (the levels and `tokens`)."""
    # A branch of weight 0 gives its ancestors nothing to spend a budget on.
    used = reduce(Column.__and__, [_weight(level, weights.get(level, {})) > 0 for level in levels])
    capacity = leaves.where(used).withColumn("capacity", F.col("tokens").cast("double") * max_epochs)
    nodes = None
    for depth, level in enumerate(levels):
        path = list(levels[:depth + 1])
        children = (capacity.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
                    .withColumn("weight", _weight(level, weights.get(level, {}))))
        if nodes is None:
            children = children.withColumn("available", F.lit(float(budget)))
        else:
            children = children.join(nodes, path[:-1])
        # Children fill up in order of capacity per weight.  The water level is what is left for those
        # still open, per unit of weight; it is highest where the first child stays below its capacity.
        siblings = Window.partitionBy(*(path[:-1] or [F.lit(0)]))
        fullness = F.col("capacity") / F.col("weight")
        order = siblings.orderBy(fullness, level)
        filled = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        children = children.withColumn("water", (F.col("available") - filled) / open_weight)
        share = F.least("capacity", F.col("weight") * F.max("water").over(siblings))
        nodes = children.select(*path, F.greatest(share, F.lit(0.0)).alias("available"))
    return leaves.join(nodes, list(levels)).withColumn("budget", F.round("available").cast("long")).drop("available")


def mix_sources(docs: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                budget_share: float, max_epochs: int, seed: int = SEED) -> DataFrame:
    """The documents of the mix with all their columns, and `tokens` and `copies`.

    `budget_share` is the size of the mix as a share of all tokens, `weights` maps values of each level
    to weights (1 where none is given, 0 leaves a branch out), and no document is used more than
    `max_epochs` times.  `copies` says how often a document is used; those not used are left out.
    A NULL in a level is a branch of its own, named `none`.  Repeated rows stand side by side in the
    order and are used alike.  An empty table gives an empty result.
    """
    keys = [f"_level{i}" for i in range(len(levels))]
    named = {k: F.coalesce(F.col(c).cast("string"), F.lit("none")) for k, c in zip(keys, levels)}
    keyed = docs.withColumns({**named, "_tokens": count_tokens()})
    narrow = checkpointed(keyed.select("doc_id", *keys, F.col("_tokens").alias("tokens")))
    leaves = narrow.groupBy(*keys).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    by_key = {k: weights.get(c, {}) for k, c in zip(keys, levels)}
    plan = (leaf_budgets(leaves, keys, by_key, total * budget_share, max_epochs)
            .select(*keys, F.expr("budget div tokens").alias("_epochs"), (F.col("budget") % F.col("tokens")).alias("_rest")))
    plan = checkpointed(plan)

    def order(epochs: str) -> Column:
        return F.xxhash64("doc_id", F.lit(seed), epochs)

    placed = running_totals(narrow.join(broadcast_if_below(plan), keys).withColumn("_order", order("_epochs")),
                            keys, ["_order"], "tokens")
    ends = (placed.where("2 * before + tokens <= 2 * _rest").groupBy(*keys).agg(F.max("_order").alias("_until")))
    plan = checkpointed(plan.drop("_rest").join(ends, keys, "left"))
    used = F.col("_epochs") + F.coalesce(order("_epochs") <= F.col("_until"), F.lit(False)).cast("long")
    return (keyed.join(broadcast_if_below(plan), keys).withColumn("_copies", used).where("_copies > 0")
            .select(*[c for c in docs.columns if c not in ("tokens", "copies")],
                    F.col("_tokens").alias("tokens"), F.col("_copies").alias("copies")))
