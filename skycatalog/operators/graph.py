"""Graph operators over link DataFrames: link following and chain ends.

All iterate joins until nothing changes.  Each round's state is checkpointed to
the session's shared checkpoint folder, so lineage stays short and a lost
executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skycatalog.session import checkpointed


def follow_links(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Walk from each start along `links` (src -> dst, at most one per src) until a name has no link.

    starts: column `start`.  Returns start, last (the last name reached), depth
    (steps taken) and cycle (whether the walk stopped before revisiting a name).
    Pointers double in reach every round, so a chain of length L takes about log2(L)
    rounds.  A chain of some length has parts of every shorter length, so a round that
    finishes no more links leaves only those that run into a cycle; these are walked
    step by step, in as many rounds as the longest of them has names.
    """
    state = links.select("src", F.col("dst").alias("to"), F.lit(1).cast("long").alias("steps"), F.lit(True).alias("open"))
    state, left = checkpointed(state), None
    while left != (left := state.where("open").count()) and left:
        target = state.select(F.col("src").alias("_src"), F.col("to").alias("_to"), F.col("steps").alias("_steps"))
        state = checkpointed(state.join(target, state["to"] == target["_src"], "left").select(
            "src", F.coalesce("_to", "to").alias("to"),
            (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"), F.col("_src").isNotNull().alias("open")))
    reached = starts.join(state, starts["start"] == state["src"], "left")
    ended = reached.where(~F.coalesce("open", F.lit(False))).select(
        "start", F.coalesce("to", "start").alias("last"), F.coalesce("steps", F.lit(0)).cast(T.IntegerType()).alias("depth"),
        F.lit(False).alias("cycle"))
    return ended.unionByName(_walk_cycles(reached.where("open").select("start"), links)) if left else ended


def _walk_cycles(starts: DataFrame, links: DataFrame) -> DataFrame:
    """The walks of `follow_links` for starts that run into a cycle."""
    walks = checkpointed(starts.select("start", F.col("start").alias("last"), F.array("start").alias("path"), F.lit(True).alias("open")))
    done = walks.where("not open")
    while not walks.isEmpty():
        stepped = walks.join(links, walks["last"] == links["src"])
        new = ~F.array_contains("path", F.col("dst"))
        walks = checkpointed(stepped.select("start", F.when(new, F.col("dst")).otherwise(F.col("last")).alias("last"),
                                            F.when(new, F.array_append("path", F.col("dst"))).otherwise(F.col("path")).alias("path"),
                                            new.alias("open")))
        done, walks = done.unionByName(walks.where("not open")), walks.where("open")
    return done.select("start", "last", (F.size("path") - 1).alias("depth"), F.lit(True).alias("cycle"))


def chain_ends(links: DataFrame) -> DataFrame:
    """For each node of a link forest, the last node reached by following `nxt`.

    links: columns `id` (unique) and `nxt` (the next id, NULL at a chain's end).
    Pointer jumping: every round each node's pointer moves to its target's pointer, so
    the pointers double in reach and a chain of length L is resolved in about log2(L)
    rounds, each one join on the pointer.  Links that form a cycle are an error.
    Returns id and `end`.
    """
    state, moved, before = links.select("id", F.coalesce(F.col("nxt"), F.col("id")).alias("to")), None, None
    while moved != 0:
        target = state.select(F.col("id").alias("_tid"), F.col("to").alias("_tto"))
        stepped = checkpointed(
            state.join(target, state["to"] == target["_tid"], "left")
            .select("id", F.coalesce(F.col("_tto"), F.col("to")).alias("to"),
                    (F.coalesce(F.col("_tto"), F.col("to")) != F.col("to")).alias("_moved")))
        state, before, moved = stepped.select("id", "to"), moved, stepped.where("_moved").count()
        if moved and moved == before:  # in a forest, fewer pointers move every round
            raise ValueError("the links form a cycle")
    return state.select("id", F.col("to").alias("end"))
