"""Chat formatting with a grammar that can be read back.

A conversation is rendered as `<s>` followed by its turns: `[SYSTEM_PROMPT]text[/SYSTEM_PROMPT]`,
`[INST]text[/INST]` for the user, `text</s>` for the assistant, and `[ROLE]role[TEXT]text[/ROLE]` for
any other role.  The result is parsed again and compared with the source.  Where they differ, a text
held one of the control strings; those get a backslash after their first character (strings that
already have some get one more), which the parser takes away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"([\[<])(\\*)(/?(?:SYSTEM_PROMPT|INST|ROLE|TEXT|s)[\]>])"
ESCAPED = r"([\[<])\\(\\*)(/?(?:SYSTEM_PROMPT|INST|ROLE|TEXT|s)[\]>])"
TURN = r"(?s).*?(?:\[/SYSTEM_PROMPT\]|\[/INST\]|\[/ROLE\]|</s>)"
MARKS = {"system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"), "user": ("[INST]", "[/INST]"), "assistant": ("", "</s>")}
START = "<s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def render(turns: Column, clean) -> Column:
    """The turns as segments of text with a flag `loss`, true for what the assistant says."""
    def segments(turn: Column) -> Column:
        role, text = turn["role"], clean(turn["text"])
        opening = F.concat(F.lit("[ROLE]"), clean(role), F.lit("[TEXT]"))
        closing = F.lit("[/ROLE]")
        for name, (before, after) in MARKS.items():
            opening = F.when(role == name, F.lit(before)).otherwise(opening)
            closing = F.when(role == name, F.lit(after)).otherwise(closing)
        parts = [(opening, F.lit(False)), (text, role == "assistant"), (closing, F.lit(False))]
        return F.array(*[F.struct(t.alias("text"), loss.alias("loss")) for t, loss in parts])

    start = F.array(F.struct(F.lit(START).alias("text"), F.lit(False).alias("loss")))
    return F.concat(start, F.flatten(F.transform(turns, segments)))


def joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    def between(chunk: Column, before: str, after: str) -> Column:
        return F.substring(chunk, F.lit(len(before) + 1), F.length(chunk) - len(before) - len(after))

    def turn(chunk: Column) -> Column:
        inner = between(chunk, "[ROLE]", "[/ROLE]")
        name = F.substring_index(inner, "[TEXT]", 1)
        role, text = F.lit("assistant"), between(chunk, *MARKS["assistant"])
        for known in ("system", "user"):
            here = chunk.startswith(MARKS[known][0])
            role = F.when(here, F.lit(known)).otherwise(role)
            text = F.when(here, between(chunk, *MARKS[known])).otherwise(text)
        other = chunk.startswith("[ROLE]")
        role = F.when(other, unescape(name)).otherwise(role)
        text = F.when(other, F.substring(inner, F.length(name) + len("[TEXT]") + 1, F.length(inner))).otherwise(text)
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    body = F.substring(formatted, F.lit(len(START) + 1), F.length(formatted))
    return F.transform(F.regexp_extract_all(body, F.lit(TURN), F.lit(0)), turn)


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, segments, turns (as parsed) and round_trip.

    Input rows hold conv_id, turn, role and text.  Turns are put in order of turn, then role, then
    text; NULL roles and texts are empty, NULL turns come first, repeated rows are turns of their own,
    and NULL conv_ids form one conversation.  `segments` splits the formatted text and flags what the
    loss is taken on.  `round_trip` is true when the parsed turns equal the source, which escaping
    guarantees.  An empty table gives an empty result; other columns are ignored.  A conversation
    becomes one string, so it must fit into one task.
    """
    turns = F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    source = (rows.groupBy("conv_id").agg(turns.alias("ordered"))
              .withColumn("source", F.transform("ordered", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))))
    plain = source.withColumn("plain", render(F.col("source"), lambda text: text))
    clash = ~F.coalesce(parse(joined(F.col("plain"))) == F.col("source"), F.lit(False))
    chosen = F.when(clash, render(F.col("source"), escape)).otherwise(F.col("plain"))
    formatted = plain.withColumn("segments", chosen).withColumn("formatted", joined(F.col("segments")))
    return (formatted.withColumn("turns", parse(F.col("formatted")))
            .select("conv_id", "formatted", "segments", "turns", (F.col("turns") == F.col("source")).alias("round_trip")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, read back from the formatted text."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    loss = formatted.withColumn("loss_text", F.array_join(learned, ""))
    return loss.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"),
                       F.sha2("loss_text", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "round_trip")
