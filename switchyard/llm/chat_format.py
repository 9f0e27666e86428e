"""Conversations as one training text each, with the answers marked for the loss.

A conversation is a row of blocks, one for each run of turns by the same role::

    <s>[INST]user<turn>Hello.<turn>Are you there?[/INST]<s>assistant<turn>Yes.</s>

Answers end with ``</s>``; what others say stands between ``[INST]`` and
``[/INST]``. Inside roles and texts, such control strings get a backslash after
their first character (one more if they had some), so only the template's own
are read as marks, and ``read_turns`` gives back every turn as it was.

Everything is a Spark expression. A conversation becomes one value, so one
task must hold it; it is the unit of the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

BEGIN, END, TURN, OPEN, CLOSE = "<s>", "</s>", "<turn>", "[INST]", "[/INST]"
_NAMES = r"(/?(?:s>|turn>|INST\]))"


def escaped(text: Column) -> Column:
    """``text`` without control strings of the template."""
    return F.regexp_replace(text, r"([<\[])(\\*+)" + _NAMES, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + _NAMES, r"$1$2$3")


def _segments(role: Column, texts: Column, trained: str) -> Column:
    """A block as (text, trained) pieces; only the texts of the trained role are marked."""
    answer = role == trained
    head = F.concat(F.when(answer, BEGIN).otherwise(BEGIN + OPEN), escaped(role))

    def plain(text: Column) -> Column:
        return F.struct(text.alias("text"), F.lit(False).alias("trained"))

    said = F.transform(texts, lambda t: F.array(plain(F.lit(TURN)), F.struct(escaped(t).alias("text"), answer.alias("trained"))))
    return F.concat(F.array(plain(head)), F.flatten(said), F.array(plain(F.when(answer, END).otherwise(CLOSE))))


def format_conversations(turns: DataFrame, trained: str = "assistant") -> DataFrame:
    """One row (conv_id, segments, formatted) per conversation of (conv_id, turn, role, text) rows.

    ``formatted`` is the text to train on, and ``segments`` cuts it into pieces
    (text, trained): the loss counts where ``trained`` is true, which is exactly on
    the texts of the role ``trained``.

    Turns are ordered by ``turn`` (null first), those with the same number by role
    and text; repeated rows are turns of their own. A null role or text is empty.
    Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    # The place of each turn whose role is not that of the turn before.
    places = F.sequence(F.lit(0), F.size("turns") - 1)
    changes = F.filter(places, lambda i: (i == 0) | (F.col("turns")[i]["role"] != F.col("turns")[F.greatest(i - 1, F.lit(0))]["role"]))
    runs = sorted_turns.select("conv_id", "turns", changes.alias("first"), F.size("turns").alias("n"))

    def block(first: Column, k: Column) -> Column:
        after = F.coalesce(F.get("first", k + 1), F.col("n"))
        texts = F.transform(F.slice("turns", first + 1, after - first), lambda t: t["text"])
        return _segments(F.col("turns")[first]["role"], texts, trained)

    blocks = runs.select("conv_id", F.flatten(F.transform("first", block)).alias("segments"))
    return blocks.select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    blocks = F.slice(F.split(formatted, BEGIN, -1), 2, F.length(formatted))
    body = F.transform(blocks, lambda b: F.split(F.regexp_replace(b, r"^\[INST\]|\[/INST\]$|</s>$", ""), TURN, -1))

    def turns(parts: Column) -> Column:
        role = unescaped(parts[0])
        return F.transform(F.slice(parts, 2, F.size(parts)), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(body, turns))


def trained_text(segments: Column) -> Column:
    """All text that the loss counts, as it was said, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescaped(s["text"])), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and digests of each formatted conversation, read back from it.

    ``turns_sha256`` covers role and text of each turn, a newline after each;
    ``loss_sha256`` the text that the loss counts. Lengths are in characters.
    """
    read = conversations.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
