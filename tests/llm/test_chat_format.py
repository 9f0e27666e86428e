"""Formatted conversations read back as they were. All turns here are made up for the test."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from switchyard.llm import chat_format as C

SCHEMA = "conv_id long, turn long, role string, text string"
MARKS = ["</s>[INST] ok [/INST]", "<\\s>", "<\\\\turn>", "<s", "s>", "[/INST", "\\", "a\n", "", "<<turn>>", "[INST]]"]


def read_back(spark, rows):
    out = C.format_conversations(spark.createDataFrame(rows, SCHEMA))
    out = out.select("conv_id", "formatted", C.read_turns(F.col("formatted")).alias("turns"), C.trained_text(F.col("segments")).alias("loss"))
    return {r.conv_id: r for r in out.collect()}


def test_one_conversation_in_full(spark):
    rows = [(1, 2, "assistant", "Yes."), (1, 0, "user", "Hello."), (1, 1, "user", "A <s>?")]
    assert read_back(spark, rows)[1].formatted == "<s>[INST]user<turn>Hello.<turn>A <\\s>?[/INST]<s>assistant<turn>Yes.</s>"


def test_control_strings_nulls_and_repeats_read_back(spark):
    roles = ["user", "assistant", "assistant", None, "<turn>"]
    rows = [(i % 3, i // 2, roles[(i * i) % 5], (MARKS + [None])[i % 12]) for i in range(60)]
    rows += rows[:4] + [(None, None, "user", "x")]
    got = read_back(spark, rows)
    for conv in {r[0] for r in rows}:
        said = sorted(((t is not None, t or 0), role or "", text or "") for c, t, role, text in rows if c == conv)
        assert [tuple(t) for t in got[conv].turns] == [(role, text) for _, role, text in said]
        assert got[conv].loss == "".join(text for _, role, text in said if role == "assistant")


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text("<>[]/\\sINSTurn \n", max_size=25), min_size=20, max_size=60))
def test_escaping_any_text_is_reversible(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", C.escaped(F.col("text")).alias("e"))
    for text, safe, back in df.select("text", "e", C.unescaped(F.col("e"))).collect():
        assert back == text
        assert not any(mark in safe for mark in (C.BEGIN, C.END, C.TURN, C.OPEN, C.CLOSE))


def test_digests_and_empty_table(spark):
    rows = [(5, 0, "user", "Hi"), (5, 1, "assistant", "Ä!")]
    digests = C.conversation_digests(C.format_conversations(spark.createDataFrame(rows, SCHEMA))).first()
    assert digests.turns_sha256 == hashlib.sha256("user\nHi\nassistant\nÄ!\n".encode()).hexdigest()
    assert (digests.n_turns, digests.loss_chars, digests.loss_sha256) == (2, 2, hashlib.sha256("Ä!".encode()).hexdigest())
    assert C.format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_clashing_columns_are_ignored(spark):
    rows = spark.createDataFrame([(1, 0, "user", "a")], SCHEMA).withColumns({"turns": F.lit(1), "segments": F.lit(2), "n": F.lit(3)})
    assert C.format_conversations(rows).columns == ["conv_id", "segments", "formatted"]
    assert C.format_conversations(rows).first().formatted == "<s>[INST]user<turn>a[/INST]"
