"""Personal data: pattern matches, and the terms that give them away.

Patterns find emails, IP addresses, card and phone numbers.  Each distinct value is a protected entity.
A term may reveal it: if `term` stands in n_t documents, n_te of them with entity e, and e in n_e of N
documents, the term's pointwise mutual information with e is log(n_te N / (n_t n_e)), and
the entity's own information is log(N / n_e).  Their quotient is the share of the entity that the term
discloses: 1 when the term appears only with it, near 0 when they are unrelated.  Terms above
`generalise_at` are replaced by a general word wherever they stand, terms above `remove_at` are removed.

All words of a text that is copied together with an entity appear only with it, and disclose nothing.  So a
term must also meet the entity in different passages: what stands before it and what follows it must vary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skycatalog.llm.common import broadcast_if_below, text_or_empty
from skycatalog.session import checkpointed

KINDS = ("email", "ip", "card", "phone")
TERM_KINDS = ("generalise", "remove")

# A match may start only where the run of characters it starts with begins, or where the last match
# ended; a later start could not match anything longer.  Possessive repeats keep long texts linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Cheap tests that every text with a match passes.
MAY_HOLD = {"email": r"@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]", "card": r"(?:[0-9][\x20-]?){13}[0-9]", "phone": r"\+[0-9]"}
BYTE = r"0*(?:[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"

MIN_SUPPORT = 3
NEAR = 4  # words on either side of a term that tell passages apart
GENERALISE_AT = 0.85
REMOVE_AT = 0.95
LABELS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "generalise": "[TERM]", "remove": ""}

DOC = ["doc_id", "text_key"]


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    count = F.length(digits)
    return (F.when(kind == "ip", value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
            .when(kind == "card", F.when(count.between(14, 19), F.call_function("luhn_check", digits)).otherwise(False))
            .when(kind == "phone", count.between(10, 15)).otherwise(True))


def _located(texts: DataFrame) -> DataFrame:
    """Every match of `pattern` in `text`: its place in code points and its value."""
    pieces = (texts.withColumn("value", F.expr("regexp_extract_all(text, pattern, 0)"))
              .withColumn("gap", F.expr("split(text, pattern)"))
              .select(*DOC, "kind", F.posexplode(F.arrays_zip("gap", "value")).alias("i", "piece"))
              .select(*DOC, "kind", "i", F.col("piece.value").alias("value"),
                      F.length("piece.gap").alias("gap")))
    order = Window.partitionBy(*DOC, "kind").orderBy("i")
    size = F.col("gap") + F.coalesce(F.length("value"), F.lit(0))
    return (pieces.withColumn("end", F.sum(size).over(order))
            .where(F.col("value").isNotNull())
            .withColumn("start", F.col("end") - F.length("value")))


def base_spans(docs: DataFrame) -> DataFrame:
    """Pattern matches that pass their checks: doc_id, text_key, kind, start, end, value.

    Matches are leftmost and do not overlap within a kind; one that fails its check is dropped and the
    text is not searched again from inside it.
    """
    text = text_or_empty()
    kinds = F.array(*[F.when(text.rlike(MAY_HOLD[k]), F.struct(F.lit(k).alias("kind"), F.lit(PATTERNS[k]).alias("pattern")))
                      for k in KINDS])
    texts = (docs.select("doc_id", F.xxhash64(text).alias("text_key"), text.alias("text"),
                         F.explode(F.array_compact(kinds)).alias("k"))
             .select(*DOC, "text", "k.kind", "k.pattern"))
    # Rows repeated with the same id and text are one document; they come out doubled and are merged here.
    found = _located(texts.dropDuplicates([*DOC, "kind"]))
    return found.where(_valid(F.col("kind"), F.col("value")))


def _words(text: Column) -> Column:
    """The words of a text in lower case, without those inside its email addresses."""
    outside = F.when(text.contains("@"), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.regexp_extract_all(F.lower(outside), F.lit(r"\p{L}{3,}"), F.lit(0))


def _terms(text: Column) -> Column:
    return F.array_distinct(_words(text))


def _in_different_passages(holders: DataFrame, entities: DataFrame, joint: DataFrame, min_support: int) -> DataFrame:
    """The pairs of entity and term, among `joint`, that meet in `min_support` different passages at least.

    A term's surroundings on one side are the NEAR words there.  If the most frequent ones cover more than one
    in `min_support` places, on either side, the places are copies of too few passages.  Copies with a few
    words changed still share most surroundings.  The start and the end of a text are like no other.
    """
    def around(w: Column, i: Column) -> Column:
        sides = [F.slice("_words", F.greatest(i + 1 - NEAR, F.lit(1)), F.least(i, F.lit(NEAR))), F.slice("_words", i + 2, NEAR)]
        own = F.concat_ws(" ", F.lit("#"), "doc_id", "text_key")
        return F.struct(w.alias("term"), *[F.when(F.size(s) > 0, F.array_join(s, " ")).otherwise(own).alias(name)
                                           for s, name in zip(sides, ("before", "after"))])

    placed = (holders.withColumn("_words", _words(F.col("text"))).select(*DOC, F.inline(F.transform("_words", around)))
              .join(broadcast_if_below(joint.select("term").distinct()), "term"))
    met = checkpointed(placed.join(entities, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
                       .join(joint.select("entity", "term"), ["entity", "term"]).select("entity", "term", "before", "after"))
    for side in ("before", "after"):
        same = met.groupBy("entity", "term", side).count()
        varied = same.groupBy("entity", "term").agg((F.sum("count") / F.max("count")).alias("passages")).where(F.col("passages") >= min_support)
        joint = joint.join(varied.select("entity", "term"), ["entity", "term"], "left_semi")
    return joint


def revealing_terms(docs: DataFrame, spans: DataFrame, min_support: int = MIN_SUPPORT,
                    generalise_at: float = GENERALISE_AT, remove_at: float = REMOVE_AT) -> tuple[DataFrame, DataFrame]:
    """Terms that disclose an entity (term, kind), and where they stand (doc_id, text_key, term).

    A term needs `min_support` documents in common with an entity, wherever in them the two stand, and as
    many different passages.  Counts are of documents; rows repeated with the same id and text are one.
    """
    text = text_or_empty()
    keyed = docs.select("doc_id", F.xxhash64(text).alias("text_key"), text.alias("text"))
    rows = checkpointed(keyed.groupBy(*DOC).agg(F.count(F.lit(1)).alias("rows")))
    n = float(rows.count())
    # Entities in fewer documents can't share enough of them with any term.
    holders = spans.select(*DOC, F.lower("value").alias("entity")).distinct()
    n_e = holders.groupBy("entity").agg(F.count(F.lit(1)).alias("n_e")).where((F.col("n_e") >= min_support) & (F.col("n_e") < n))
    entities = checkpointed(holders.join(n_e, "entity").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "entity", "n_e"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    texts = keyed.join(broadcast_if_below(entities.select("_id", "_key").distinct()), same, "left_semi").dropDuplicates(DOC)
    here = checkpointed(texts.select(*DOC, F.explode(_terms(F.col("text"))).alias("term")))

    def disclosure(n_te: str, n_t: str) -> Column:
        return F.log(F.col(n_te) * n / (F.col(n_t) * F.col("n_e"))) / F.log(n / F.col("n_e"))

    # A term stands in at least the documents that hold some of these entities.  That bound alone clears
    # common words, before they are paired with entities and before any other text is searched for them.
    at_least = here.groupBy("term").agg(F.count(F.lit(1)).alias("at_least")).where(F.col("at_least") >= min_support)
    most = entities.agg(F.max("n_e")).first()[0] or 0
    rare = at_least.where(F.log(n / F.col("at_least")) >= generalise_at * F.log(n / F.lit(float(max(most, 1)))))
    pairs = (here.join(rare, "term").join(entities, same)
             .where(disclosure("n_e", "at_least") >= generalise_at))
    joint = checkpointed(pairs.groupBy("entity", "term", "n_e", "at_least").agg(F.count(F.lit(1)).alias("n_te"))
                         .where((F.col("n_te") >= min_support) & (disclosure("n_te", "at_least") >= generalise_at)))
    joint = checkpointed(_in_different_passages(texts, entities, joint, min_support))
    # Only counts leave the tasks here; places are looked up for the few terms that disclose something.
    repeated = rows.where(F.col("rows") > 1).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "rows")
    share = 1 / F.coalesce("rows", F.lit(1))
    n_t = (keyed.join(broadcast_if_below(repeated), same, "left").select(share.alias("share"), F.explode(_terms(F.col("text"))).alias("term"))
           .join(broadcast_if_below(joint.select("term").distinct()), "term")
           .groupBy("term").agg(F.round(F.sum("share")).alias("n_t")))
    disclosed = checkpointed(joint.join(n_t, "term").groupBy("term").agg(F.max(disclosure("n_te", "n_t")).alias("disclosure"))
                             .where(F.col("disclosure") >= generalise_at))
    standing = checkpointed(keyed.select(*DOC, F.explode(_terms(F.col("text"))).alias("term"))
                            .join(broadcast_if_below(disclosed.select("term")), "term").distinct())
    kind = F.when(F.col("disclosure") >= remove_at, "remove").otherwise("generalise")
    return disclosed.select("term", kind.alias("kind")), standing


def _term_spans(docs: DataFrame, terms: DataFrame, standing: DataFrame) -> DataFrame:
    """Every place of the disclosing terms, in the documents that hold them."""
    holders = standing.join(terms, "term").distinct().select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "term", "kind").groupBy("_id", "_key", "kind").agg(
        F.array_join(F.collect_set("term"), "|").alias("terms"))
    text = text_or_empty()
    keyed = docs.select("doc_id", F.xxhash64(text).alias("text_key"), text.alias("text"))
    here = keyed.join(broadcast_if_below(holders), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
    # Terms are whole words, so all of one kind are located at once.
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), "terms", F.lit(r")(?!\p{L})"))
    texts = here.select(*DOC, "text", "kind", pattern.alias("pattern"))
    return (_located(texts.dropDuplicates([*DOC, "kind"]))
            .select(*DOC, "kind", "start", "end"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_key and `spans`, an array of start, rank, kind and end.

    `spans` is sorted by start, then by kind in the order of KINDS and TERM_KINDS (`rank`).  Pattern
    matches are always all there; term spans are added where they don't overlap one.  A NULL text is an
    empty one, rows repeated with the same doc_id and text get the same spans, and an empty table gives
    an empty result.  Other columns are ignored.
    """
    base = checkpointed(base_spans(docs))
    terms, standing = revealing_terms(docs, base)
    places = base.select(*DOC, "kind", "start", "end").unionByName(_term_spans(docs, checkpointed(terms), standing))
    names = F.array(*[F.lit(k) for k in KINDS + TERM_KINDS])
    span = F.struct(F.col("start").cast("long").alias("start"), F.array_position(names, F.col("kind")).alias("rank"), "kind",
                    F.col("end").cast("long").alias("end"))
    grouped = (places.withColumn("span", span).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
               .agg(F.sort_array(F.collect_list("span")).alias("_spans")))
    patterns = F.filter("_spans", lambda s: s["rank"] <= len(KINDS))
    grouped = grouped.withColumn("_base", patterns).withColumn("_spans", F.filter("_spans", lambda s: (
        s["rank"] <= len(KINDS)) | ~F.exists("_base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))))
    keyed = docs.select("doc_id", F.xxhash64(text_or_empty()).alias("text_key"))
    return (keyed.join(grouped, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
            .select(*DOC, F.coalesce("_spans", F.array().cast("array<struct<start:bigint,rank:bigint,kind:string,end:bigint>>")).alias("spans")))


def sanitise(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by the label of its kind.

    Of overlapping spans the first decides the label and all of them are covered.  A NULL text stays
    NULL; other columns pass through.
    """
    found = find_personal_data(docs).dropDuplicates(DOC).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("spans").alias("_spans"))
    joined = docs.join(found, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(text_or_empty()) == F.col("_key")))
    label = "CASE s.kind " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in LABELS.items()) + " END"
    masked = F.expr(f"""aggregate(_spans, struct('' AS done, 0L AS at),
        (a, s) -> struct(
            concat(a.done, IF(s.start >= a.at, concat(substring(text, int(a.at + 1), int(s.start - a.at)), {label}), '')) AS done,
            greatest(a.at, s.end) AS at),
        a -> concat(a.done, substring(text, int(a.at + 1))))""")
    return joined.select(*[F.when(F.size("_spans") > 0, masked).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c)
                           for c in docs.columns])


def span_digests(found: DataFrame) -> DataFrame:
    """Counts per kind, the digest of the pattern matches and the list of all spans as kind:start:end."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["rank"] <= len(KINDS))
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
