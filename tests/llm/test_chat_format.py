"""Transcripts from event logs, read back exactly."""

import pytest
from pyspark.sql import functions as F

from ladderlake.llm.chat_format import escape, format_chats, learned_text, read_turns, rebuild_messages, unescape

EVENTS = "conv_id long, message long, seq long, kind string, role string, text string, formatted int"


def log(spark, rows):
    return spark.createDataFrame([(*row, 0) for row in rows], EVENTS)


# Made-up events of a chat service, out of order and with one event logged twice.
CHAT = [
    (1, 2, 12, "delta", "assistant", "wrong draft"), (1, 2, 11, "start", "assistant", None),
    (1, 2, 13, "regenerate", "assistant", None), (1, 2, 15, "delta", "assistant", "/s> done"),
    (1, 2, 14, "delta", "assistant", "see <"), (1, 2, 14, "delta", "assistant", "see <"),
    (1, 1, 1, "start", "user", None), (1, 1, 2, "delta", "user", "helo"), (1, 1, 3, "edit", "user", "hello"),
    (1, 1, 4, "delta", "user", " there"),
]


def test_events_fold_into_final_messages(spark):
    found = {(r.message, r.role, r.text) for r in rebuild_messages(log(spark, CHAT)).collect()}
    assert found == {(1, "user", "hello there"), (2, "assistant", "see </s> done")}


def test_transcript_marks_answers_and_hides_control_strings(spark):
    row = format_chats(log(spark, CHAT)).select("formatted", learned_text(F.col("formatted"), F.col("learned")).alias("said")).first()
    assert row.formatted == "[INST]user\nhello there[/INST]<s>see <\\/s> done</s>"
    assert row.said == "see </s> done"


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "<\\/s>", "<\\\\s>[\\INST]", "<", "[", "\\", "$1 \\\\", "", " \n", "é😀" * 4000, "<s", "INST]"])
def test_escaping_can_be_undone(spark, text):
    escaped = escape(F.lit(text))
    row = spark.range(1).select(escaped.alias("there"), unescape(escaped).alias("back")).first()
    assert row.back == text
    assert not any(mark in row.there for mark in ("<s>", "</s>", "[INST]", "[/INST]"))


def test_odd_events_read_back(spark):
    # Null texts and roles, odd role names, control strings everywhere, and a message that only has an edit.
    turns = [("user", None), ("assistant", "<s>"), (None, "[INST]"), ("a\\n\nb[/INST]", "x\ny"), ("assistant", ""), ("system", "</s>" * 3)]
    rows = [(7, n, 10 * n + k, kind, role, text) for n, (role, text) in enumerate(turns) for k, kind in enumerate(("start", "edit"))]
    rows.append((8, 0, 0, "edit", "user", "alone"))
    found = {r.conv_id: r for r in format_chats(log(spark, rows)).select("conv_id", read_turns(F.col("formatted")).alias("turns")).collect()}
    assert [tuple(t) for t in found[7].turns] == [(role or "", text or "") for role, text in turns]
    assert [tuple(t) for t in found[8].turns] == [("", "alone")]


def test_no_events(spark):
    assert format_chats(log(spark, [])).collect() == []
