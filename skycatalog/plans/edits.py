"""Curation edits: deletes with SET NULL on children, planet renames, insert-if-absent loads.

Edits apply in ascending (edited_at, edit_id), each edit_id once.  Star and
system deletes commute with everything else, so they run as set operations
(anti-joins and SET NULL joins).  Planet deletes and renames do not: whether a
rename applies, or collides, depends on the earlier edits of the same names.

They are replayed as moves of tokens.  Each stored planet is a token sitting on
its name.  A *move* is a delete, or a rename to a different name; a move on a
name applies exactly when a token sits there, and the token then dies or moves
to the new name.  So a token that arrives on a name (or starts there) next takes
the first move leaving that name after its arrival.  That "next move" is a
suffix minimum over each name's events in time order, range-partitioned so that
a name with many edits is spread over many tasks; following next moves from
each planet's first move is a chain, resolved by pointer jumping in about log2 of
the chain length rounds.  A token's last move gives its outcome.

A rename onto a name another token holds is an error.  In the token model that
happens exactly when two tokens' chains reach the same move (both sat on the
name it leaves) or two surviving tokens end on the same name; both are found
with keyed aggregates, and evaluating the result then fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycatalog.functions.names import visualization_url
from skycatalog.operators.graph import chain_ends
from skycatalog.operators.relational import delete_keys, insert_if_absent, set_null_where_deleted, suffix_min
from skycatalog.session import checkpointed

COLLISION_MESSAGE = "a rename gives a planet the name of another current planet"


def distinct_edits(edits: DataFrame) -> DataFrame:
    """Each edit_id once (repeated deliveries are identical rows)."""
    return edits.dropDuplicates(["edit_id"])


def deleted_names(edits: DataFrame, target: str) -> DataFrame:
    """Distinct names of delete edits on a target, as column `key`."""
    return (edits.where((F.col("target") == target) & (F.col("op") == "delete"))
            .select(F.col("name").alias("key")).distinct())


def planet_moves(edits: DataFrame) -> DataFrame:
    """Planet edits that remove a token from `name`: deletes, and renames to another name."""
    is_move = ((F.col("op") == "delete")
               | ((F.col("op") == "rename") & F.col("new_name").isNotNull() & (F.col("new_name") != F.col("name"))))
    return (edits.where((F.col("target") == "planet") & F.col("name").isNotNull() & is_move)
            .select("edit_id", "edited_at", "op", "name", "new_name"))


def next_moves(moves: DataFrame, planet_names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first move leaving a name after each arrival on it.

    Returns (links, starts): links has id (a move) and nxt (the move its token
    takes next: for a rename, the first move leaving the new name after it; NULL
    for a delete or when none follows); starts has pl_name and first (the first
    move on a stored planet's own name), for planets with such a move.
    """
    timed = moves.select("op", "name", "new_name", F.col("edited_at").cast("timestamp").alias("_at"),
                         F.col("edit_id").cast("bigint").alias("_id"))
    departures = timed.select("name", "_at", "_id", F.struct("_at", "_id").alias("_dep"),
                              F.lit(None).cast("bigint").alias("_src"), F.lit(None).cast("string").alias("_planet"))
    no_move = F.lit(None).cast(departures.schema["_dep"].dataType)
    arrivals = timed.where(F.col("op") == "rename").select(
        F.col("new_name").alias("name"), "_at", "_id", no_move.alias("_dep"),
        F.col("_id").alias("_src"), F.lit(None).cast("string").alias("_planet"))
    touched = planet_names.select("pl_name").where(F.col("pl_name").isNotNull()).join(
        moves.select(F.col("name").alias("pl_name")).distinct(), "pl_name", "left_semi")
    initial = touched.select(
        F.col("pl_name").alias("name"), F.lit(None).cast("timestamp").alias("_at"),
        F.lit(None).cast("bigint").alias("_id"), no_move.alias("_dep"),
        F.lit(None).cast("bigint").alias("_src"), F.col("pl_name").alias("_planet"))
    # "First move at or after this event" on the same name; starting tokens have
    # no time, sort first and so see every move on their name.
    events = checkpointed(
        suffix_min(departures.unionByName(arrivals).unionByName(initial), "name", ["_at", "_id"],
                   "_dep", "_first_dep").select("_src", "_planet", F.col("_first_dep")["_id"].alias("_next")))
    from_renames = events.where(F.col("_src").isNotNull()).select(F.col("_src").alias("id"),
                                                                    F.col("_next").alias("nxt"))
    links = moves.select(F.col("edit_id").cast("bigint").alias("id")).join(from_renames, "id", "left")
    starts = events.where(F.col("_planet").isNotNull()).select(F.col("_planet").alias("pl_name"),
                                                                F.col("_next").alias("first"))
    return links, starts.where(F.col("first").isNotNull())


def planet_edit_outcomes(planet_names: DataFrame, edits: DataFrame) -> DataFrame:
    """For each stored planet that a planet edit reaches: its final name, or deleted.

    Columns orig_name, final_name, deleted and last_edit, the last edit that moved it.  Evaluating
    the result fails when a rename lands on the name of another current planet.
    """
    moves = planet_moves(distinct_edits(edits))
    links, starts = next_moves(moves, planet_names)
    ends = chain_ends(links)
    last = moves.select(F.col("edit_id").cast("bigint").alias("end"), F.col("op").alias("_op"), F.col("new_name").alias("_to"))
    outcome = (starts.join(ends.select(F.col("id").alias("first"), "end"), "first")
               .join(last, "end")
               .select(F.col("pl_name").alias("orig_name"), "end",
                       F.when(F.col("_op") == "rename", F.col("_to")).alias("final_name"),
                       (F.col("_op") == "delete").alias("deleted")))
    # Two tokens whose chains reach the same move sat on one name together.
    shared = (outcome.groupBy("end").agg(F.count(F.lit(1)).alias("_tokens"))
              .where(F.col("_tokens") > 1).select("end", F.lit(True).alias("_shared")))
    # Two survivors on one name: two renamed tokens, or a renamed token and an untouched planet.
    renamed = outcome.where(~F.col("deleted")).select("final_name")
    untouched = (planet_names.select(F.col("pl_name").alias("final_name"))
                 .join(starts.select(F.col("pl_name").alias("final_name")), "final_name", "left_anti"))
    crowded = (renamed.unionByName(untouched.join(renamed.distinct(), "final_name", "left_semi"))
               .groupBy("final_name").agg(F.count(F.lit(1)).alias("_holders"))
               .where(F.col("_holders") > 1).select("final_name", F.lit(True).alias("_crowded")))
    checked = outcome.join(shared, "end", "left").join(crowded, "final_name", "left")
    clash = F.coalesce(F.col("_shared"), F.lit(False)) | (
        F.coalesce(F.col("_crowded"), F.lit(False)) & ~F.col("deleted"))
    # The check is a row condition, which no query can prune.
    free = F.when(clash, F.raise_error(F.lit(COLLISION_MESSAGE)).cast("boolean")).otherwise(F.lit(True))
    return checked.where(free).select("orig_name", "final_name", "deleted", F.col("end").alias("last_edit"))


def apply_outcomes(planets: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Drop deleted planets; rename the others and recompute their visualization address."""
    joined = planets.join(outcomes, planets["pl_name"] == outcomes["orig_name"], "left")
    kept = joined.where(~F.coalesce(F.col("deleted"), F.lit(False)))
    renamed = F.col("final_name").isNotNull() & (F.col("final_name") != F.col("pl_name"))
    new_name = F.when(renamed, F.col("final_name")).otherwise(F.col("pl_name"))
    cols: list[Column] = []
    for c in planets.columns:
        if c == "pl_name":
            cols.append(new_name.alias("pl_name"))
        elif c == "visualization_url":
            cols.append(F.when(renamed, visualization_url(F.col("final_name")))
                        .otherwise(F.col("visualization_url")).alias(c))
        else:
            cols.append(planets[c])
    return kept.select(*cols)


def apply_catalog_edits(systems: DataFrame, stars: DataFrame, planets: DataFrame,
                        edits: DataFrame, planet_names: DataFrame | None = None) -> dict[str, DataFrame]:
    """Systems, stars and planets after all edits.

    planet_names (column pl_name) may name the planets from a cheaper plan than
    `planets`, for example the build's planets before labelling.
    """
    edits = distinct_edits(edits)
    gone_systems = deleted_names(edits, "system")
    gone_stars = deleted_names(edits, "star")
    systems_after = delete_keys(systems, "system_key", gone_systems)
    stars_after = set_null_where_deleted(delete_keys(stars, "star_name", gone_stars), "system_key", gone_systems)
    planets_after = apply_outcomes(set_null_where_deleted(planets, "star_name", gone_stars),
                                   planet_edit_outcomes(planets if planet_names is None else planet_names,
                                                        edits))
    return {"systems": systems_after, "stars": stars_after, "planets": planets_after}


APPLIED, NO_ROW, REJECTED = "applied", "no row", "rejected"
END_OF_TIME = (1 << 63) - 1


def edit_outcomes(edits: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct edits with `outcome`: what each does when all are applied in time order and none may fail.

    stored: target and name of every row of the tables.  An edit finds a row under its name if the last
    applied edit before it that touched the name put one there, or none did and the row was stored; the
    same tells whether the new name of a rename is free.  So outcomes depend on earlier outcomes.  All
    edits count as applied at first, and every round looks each name up again for all edits at once, until
    no outcome changes.  A round settles at least the earliest open edit of each chain of names, and in
    practice nearly all of them, since only rejected edits and repeated deletes mislead later ones.
    """
    is_delete = (F.col("op") == "delete") & F.col("target").isin("star", "system", "planet")
    is_rename = (F.col("op") == "rename") & (F.col("target") == "planet")
    key = lambda name: F.concat("target", F.lit(":"), name)
    known = checkpointed(distinct_edits(edits).select(
        "edit_id", "edited_at", "target", "op", "name", "new_name", F.coalesce(is_delete | is_rename, F.lit(False)).alias("valid"),
        F.coalesce(is_rename, F.lit(False)).alias("rename"), key("name").alias("_from"),
        F.when(is_rename & (F.col("new_name") != F.col("name")), key("new_name")).alias("_to")))
    touched = known.select(F.explode(F.array("_from", "_to")).alias("_name")).where("_name is not null").distinct()
    back = [(-F.unix_micros(F.col("edited_at").cast("timestamp"))).alias("_at"), (-F.col("edit_id")).alias("_id")]
    event = lambda name, effect, full: F.struct(F.col(name).alias("_name"), F.lit(effect).alias("_effect"), F.lit(full).alias("_full"))
    none = F.lit(None).cast("boolean")
    initial = (stored.select(key("name").alias("_name")).join(touched, "_name", "left_semi")
               .select("_name", F.lit(END_OF_TIME).alias("_at"), F.lit(END_OF_TIME).alias("_id"), F.lit(True).alias("_effect"),
                       F.lit(True).alias("_full"), F.lit(None).cast("long").alias("edit_id")))
    state, changed = known.where("valid").withColumn("outcome", F.lit(APPLIED)), 1
    while changed:
        moves = (F.col("outcome") == APPLIED) & (~F.col("rename") | F.col("_to").isNotNull())
        # Each edit asks about its names and, if it applies, empties one and fills the other.
        asked = F.array(event("_from", False, None), event("_to", False, None))
        done = F.when(moves, F.array(event("_from", True, False), event("_to", True, True)))
        events = (state.select("edit_id", *back, F.explode(F.concat(asked, F.coalesce(done, F.slice(asked, 1, 0)))).alias("_e"))
                  .select("_e._name", "_at", "_id", "_e._effect", F.coalesce("_e._full", none).alias("_full"), "edit_id")
                  .where("_name is not null").unionByName(initial)
                  .withColumn("_order", F.when(F.col("_effect"), 0).otherwise(1))
                  .withColumn("_seen", F.when(F.col("_effect"), F.struct("_at", "_id", "_full"))))
        # Time runs backwards here, so the smallest effect at or after a question is the last one before it.
        answers = suffix_min(events, "_name", ["_at", "_id", "_order"], "_seen", "_last").where("not _effect")
        full = F.coalesce(F.col("_last._full"), F.lit(False))
        found = answers.select("edit_id", "_name", full.alias("_full")).groupBy("edit_id").agg(
            F.collect_set(F.when(F.col("_full"), F.col("_name"))).alias("_rows"))
        taken = F.col("new_name").isNull() | F.coalesce(F.array_contains("_rows", F.col("_to")), F.lit(False))
        outcome = (F.when(~F.coalesce(F.array_contains("_rows", F.col("_from")), F.lit(False)), NO_ROW)
                   .when(F.col("rename") & taken, REJECTED).otherwise(APPLIED))
        state = checkpointed(state.withColumnRenamed("outcome", "_before").join(found, "edit_id", "left")
                             .withColumn("outcome", outcome).drop("_rows"))
        changed = state.where("outcome <> _before").count()
        state = state.drop("_before")
    return (known.join(state.select("edit_id", "outcome"), "edit_id", "left")
            .select("edit_id", "edited_at", "target", "op", "name", "new_name", F.coalesce("outcome", F.lit(REJECTED)).alias("outcome")))


def _detached(children: DataFrame, reference: str, gone: DataFrame, deletes: DataFrame) -> DataFrame:
    """edit_id and the number of children that still stood when the edit deleted the row they refer to.

    gone: key and at, for children that were deleted themselves; deletes: edit_id, name and at.
    """
    referring = children.select("key", F.col(reference).alias("name")).join(gone.withColumnRenamed("at", "_gone"), "key", "left")
    return (referring.join(deletes, "name").where(F.col("_gone").isNull() | (F.col("_gone") > F.col("at")))
            .groupBy("edit_id").agg(F.count(F.lit(1)).alias("detached")))


def apply_edits_with_log(systems: DataFrame, stars: DataFrame, planets: DataFrame,
                         edits: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The tables after all edits that can be applied, and a log: edit_id, target, op, name, outcome, detached.

    Unlike `apply_catalog_edits`, an edit that cannot be applied is rejected and fails nothing.
    """
    names = [table.select(F.lit(target).alias("target"), F.col(column).alias("name"))
             for target, table, column in (("system", systems, "system_key"), ("star", stars, "star_name"), ("planet", planets, "pl_name"))]
    log = checkpointed(edit_outcomes(edits, names[0].unionByName(names[1]).unionByName(names[2])))
    applied = log.where(F.col("outcome") == APPLIED)
    at = F.struct("edited_at", "edit_id").alias("at")
    deletes = {t: applied.where((F.col("op") == "delete") & (F.col("target") == t)).select("edit_id", "name", at) for t in ("star", "system", "planet")}
    lost_planets = (planet_edit_outcomes(planets.select("pl_name"), applied).where("deleted")
                    .join(deletes["planet"].withColumnRenamed("edit_id", "last_edit"), "last_edit").select(F.col("orig_name").alias("key"), "at"))
    lost_stars = deletes["star"].select(F.col("name").alias("key"), "at")
    detached = _detached(planets.withColumn("key", F.col("pl_name")), "star_name", lost_planets, deletes["star"]).unionByName(
        _detached(stars.withColumn("key", F.col("star_name")), "system_key", lost_stars, deletes["system"]))
    counted = log.join(detached, "edit_id", "left").select(
        "edit_id", "target", "op", "name", "outcome", F.coalesce("detached", F.lit(0)).cast("long").alias("detached"))
    return apply_catalog_edits(systems, stars, planets, applied), counted


def rename_planets(planets: DataFrame, edits: DataFrame, planet_names: DataFrame | None = None) -> DataFrame:
    """Planets after the rename edits alone, applied in time order (planet_names as above)."""
    renames = distinct_edits(edits).where(F.col("op") == "rename")
    return apply_outcomes(planets, planet_edit_outcomes(planets if planet_names is None else planet_names, renames))


def delete_stars_set_null(stars: DataFrame, planets: DataFrame, edits: DataFrame) -> dict[str, DataFrame]:
    gone = deleted_names(distinct_edits(edits), "star")
    return {"stars": delete_keys(stars, "star_name", gone),
            "planets": set_null_where_deleted(planets, "star_name", gone)}


def delete_systems_set_null(systems: DataFrame, stars: DataFrame, edits: DataFrame) -> dict[str, DataFrame]:
    gone = deleted_names(distinct_edits(edits), "system")
    return {"systems": delete_keys(systems, "system_key", gone),
            "stars": set_null_where_deleted(stars, "system_key", gone)}


def insert_new_planets(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored planets plus batch planets with a new name; existing rows win every conflict."""
    return insert_if_absent(existing, batch, "pl_name")
