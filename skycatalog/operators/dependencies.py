"""Discovery of functional dependencies: which columns of a table determine which others."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycatalog.session import checkpointed

MAX_VIOLATIONS = 0.05  # of the rows
MIN_SHARED = 0.5  # of a determinant's rows that must share its values with another row


RULE_SCHEMA = "determinant_1 string, determinant_2 string, dependent string, rows long, violations long"
Determinant = tuple[str, ...]


def _keyed(cells: DataFrame, carried: dict[Determinant, list[str]]) -> DataFrame:
    """Each row once per determinant without a NULL: the determinant's place in `carried` (d), the hash of its
    values (key), and the cells named there (o: dependent, its place among the columns, and value)."""
    at = {c: i for i, c in enumerate(cells.columns)}
    keys = [F.when(~F.greatest(*[F.col(c).isNull() for c in (*d, d[0])]), F.struct(
        F.lit(i).alias("d"), F.xxhash64(*d).alias("key"),
        F.array(*[F.struct(F.lit(at[c]).alias("dependent"), F.col(c).alias("value")) for c in others]).alias("o")))
        for i, (d, others) in enumerate(carried.items())]
    return cells.select(F.explode(F.array_compact(F.array(*keys))).alias("k")).select("k.*")


def _sizes(cells: DataFrame, determinants: list[Determinant]) -> dict[Determinant, tuple[int, int]]:
    """For each determinant, its rows and how many of them share their values with another row."""
    if not determinants:
        return {}
    sizes = _keyed(cells, {d: [] for d in determinants}).groupBy("d", "key").agg(F.count(F.lit(1)).alias("n"))
    shared = F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0))
    found = sizes.groupBy("d").agg(F.sum("n").alias("rows"), shared.alias("shared")).collect()
    return {determinants[r["d"]]: (r["rows"], r["shared"]) for r in found}


def _possible(cells: DataFrame, determinants: list[Determinant]) -> dict[Determinant, list[str]]:
    """The dependents of each determinant that one bit of their values does not rule out.

    Rows with the most frequent dependent of a group agree in every bit of its hash.  So a group has at least
    as many violations as rows on the rarer side of a bit.  Half of the groups are enough for unrelated columns:
    what breaks a rule there breaks it in the whole table.
    """
    if not determinants:
        return {}
    key = {d: F.xxhash64(*d) for d in determinants}
    keys = [F.when(~F.greatest(*[F.col(c).isNull() for c in (*d, d[0])]) & (key[d] > 0), F.struct(F.lit(i).alias("d"), key[d].alias("key")))
            for i, d in enumerate(determinants)]
    # Both counts of a column in one number: rows in the lower half, rows with the bit in the upper half.
    counts = [F.when(F.col(c).isNull(), 0).when(F.col(c).bitwiseAND(F.lit(1)) == 1, (1 << 32) + 1).otherwise(1).alias(c) for c in cells.columns]
    groups = (cells.select(F.array_compact(F.array(*keys)).alias("k"), *counts).select(F.explode("k").alias("k"), *cells.columns)
              .groupBy("k.d", "k.key").agg(*[F.sum(c).alias(c) for c in cells.columns]))
    odd, rows = (lambda c: F.shiftright(c, 32)), (lambda c: F.col(c).bitwiseAND(F.lit((1 << 32) - 1)))
    least = groups.groupBy("d").agg(*[F.sum(F.least(odd(c), rows(c) - odd(c))).alias(c) for c in cells.columns]).collect()
    filled = _filled(cells, determinants)
    broken = {determinants[r["d"]]: r for r in least}
    return {d: [c for c in cells.columns if c not in d and filled[d, c]
                and (d not in broken or broken[d][c] <= MAX_VIOLATIONS * filled[d, c])] for d in determinants}


def _filled(cells: DataFrame, determinants: list[Determinant]) -> dict[tuple[Determinant, str], int]:
    """For each determinant and column, the rows with no NULL in any of them."""
    # Rows with the same columns filled count together.
    alike = cells.select(*[F.col(c).isNotNull().alias(c) for c in cells.columns]).groupBy(*cells.columns).agg(F.count(F.lit(1)).alias("_n"))
    whole = F.array_compact(F.array(*[F.when(F.least(*[F.col(c) for c in (*d, d[0])]), F.lit(i)) for i, d in enumerate(determinants)]))
    found = (alike.select(F.explode(whole).alias("_d"), "_n", *cells.columns).groupBy("_d")
             .agg(*[F.sum(F.when(F.col(c), F.col("_n")).otherwise(0)).alias(c) for c in cells.columns]).collect())
    return {(d, c): 0 for d in determinants for c in cells.columns} | {(determinants[r["_d"]], c): r[c] for r in found for c in cells.columns}


def _holding(cells: DataFrame, possible: dict[Determinant, list[str]]) -> dict[tuple[Determinant, str], tuple[int, int]]:
    """Rows and violations of the possible dependencies that hold, by a count of all their values."""
    possible = {d: others for d, others in possible.items() if others}
    if not possible:
        return {}
    found = (_keyed(cells, possible).select("d", "key", F.inline("o")).where(F.col("value").isNotNull())
             .groupBy("d", "dependent", "key", "value").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("d", "dependent", "key").agg(F.sum("n").alias("n"), F.max("n").alias("most"))
             .groupBy("d", "dependent").agg(F.sum("n").alias("rows"), F.sum(F.col("n") - F.col("most")).alias("violations")))
    determinants = list(possible)
    return {(determinants[r["d"]], cells.columns[r["dependent"]]): (r["rows"], r["violations"])
            for r in found.where(F.col("violations") <= MAX_VIOLATIONS * F.col("rows")).collect()}


def column_dependencies(table: DataFrame) -> DataFrame:
    """determinant_1, determinant_2 (NULL for one column), dependent, rows and violations of each dependency.

    Rows with a NULL in any of the columns do not count.  Violations are the fewest rows to remove so that
    equal determinants have equal dependents: in each group of equal determinants, all rows but those with
    the most frequent dependent.  Pairs of columns are left out where one of them is enough, and where they
    are nearly a key.  A pair shares its values in no more rows than either column does, which rules out most
    pairs of measurements before any is grouped.  Most of the other dependencies are ruled out by one bit of
    each value, and pairs by what a single column determines, so few have all their values counted.
    """
    columns = sorted(table.columns)
    cells = checkpointed(table.select(*[F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(c) for c in columns]))
    pairs = list(combinations(columns, 2))
    sizes = _sizes(cells, [(c,) for c in columns])
    shared = {c: n for (c,), (_, n) in sizes.items()}
    filled = cells.agg(*[F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull()).alias(str(i)) for i, (a, b) in enumerate(pairs)]).first()
    due = [(a, b) for i, (a, b) in enumerate(pairs) if filled[i] and min(shared.get(a, 0), shared.get(b, 0)) >= MIN_SHARED * filled[i]]
    sizes |= _sizes(cells, due)
    possible = _possible(cells, [d for d, (rows, sharing) in sizes.items() if sharing >= MIN_SHARED * rows])
    alone = _holding(cells, {d: others for d, others in possible.items() if len(d) == 1})
    together = _holding(cells, {d: [c for c in others if not any(((one,), c) in alone for one in d)]
                                for d, others in possible.items() if len(d) == 2})
    rules = [(d[0], d[1] if len(d) == 2 else None, c, *counts) for (d, c), counts in {**alone, **together}.items()]
    return table.sparkSession.createDataFrame(rules, RULE_SCHEMA)
