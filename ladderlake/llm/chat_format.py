"""Chat transcripts rebuilt from the event log of a chat service, ready for training.

The log is the only record of what was said.  An answer arrives as pieces of text,
may be replaced by an edit, and starts over when it is generated again.  Folding a
message's events in their order gives the text that the user was left with.

In the transcript, prompts stand between ``[INST]`` and ``[/INST]`` after a line with
their role, and answers between ``<s>`` and ``</s>``.  A control string inside a text
gets a backslash after its first character, and one that has backslashes there gets
one more, so that reading the transcript gives back every text exactly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Role whose texts are learned.
ANSWERS = "assistant"

#: Kinds of events that void what a message held before them.
RESTARTS = ("start", "regenerate", "edit")

_CONTROL = r"(/?(?:INST\]|s>))"
_PROMPT = r"\[INST\](?s:.*?)\[/INST\]"
_ANSWER = r"<s>(?s:.*?)</s>"


def escape(text: Column) -> Column:
    """``text`` without any control string; see :func:`unescape`."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _CONTROL, "$1$2$3")


def rebuild_messages(events: DataFrame) -> DataFrame:
    """The final messages of a log: ``conv_id, message, role, text``.

    ``events`` has ``conv_id``, ``message`` (a number that orders a conversation's
    messages), ``seq`` (the order of events), ``kind``, ``role`` and ``text``.  Kinds are
    ``start``, ``delta`` (more text), ``edit`` (the whole text so far becomes this one) and
    ``regenerate`` (the text so far is void).  A message without ``start`` has an empty
    role, null texts are empty, repeated events count once, and rows arrive in any order.
    """
    placed = events.select("conv_id", "message", "seq", "kind", "role", "text").repartition("conv_id").distinct()
    restart = F.max(F.when(F.col("kind").isin(*RESTARTS), F.col("seq"))).over(Window.partitionBy("conv_id", "message"))
    role = F.max_by("role", F.when(F.col("kind") == "start", F.col("seq")))
    live = F.coalesce(F.col("seq") >= F.col("restart"), F.lit(True))
    piece = F.when(live, F.struct("seq", F.coalesce("text", F.lit("")).alias("text")))
    pieces = F.transform(F.sort_array(F.collect_list(piece)), lambda p: p["text"])
    return (
        placed.withColumn("restart", restart)
        .groupBy("conv_id", "message")
        .agg(F.coalesce(role, F.lit("")).alias("role"), F.array_join(pieces, "").alias("text"))
    )


def _rendered(role: Column, text: Column) -> Column:
    # A role is one line: its line breaks and backslashes are written as two characters.
    line = F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    prompt = F.concat(F.lit("[INST]"), escape(line), F.lit("\n"), escape(text), F.lit("[/INST]"))
    return F.when(role == ANSWERS, F.concat(F.lit("<s>"), escape(text), F.lit("</s>"))).otherwise(prompt)


def format_chats(events: DataFrame) -> DataFrame:
    """Per conversation ``conv_id``, the transcript ``formatted`` and its loss mask ``learned``.

    ``learned`` lists ``start`` and ``length`` of every answer in the transcript, in code
    points from 0; markers are not part of it.  See :func:`rebuild_messages` for ``events``.
    """
    turns = rebuild_messages(events).withColumn("turn", _rendered(F.col("role"), F.col("text")))
    earlier = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum(F.length("turn")).over(earlier), F.lit(0))
    answer = F.struct((F.col("begin") + 3).alias("start"), (F.length("turn") - 7).cast("long").alias("length"))
    return (
        turns.withColumn("begin", begin)
        .groupBy("conv_id")
        .agg(
            F.array_join(
                F.transform(F.sort_array(F.collect_list(F.struct("message", "turn"))), lambda m: m["turn"]), ""
            ).alias("formatted"),
            F.sort_array(F.collect_list(F.when(F.col("role") == ANSWERS, answer))).alias("learned"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """``role`` and ``text`` of every turn of a transcript, in order."""

    def turn(part: Column) -> Column:
        body = part.substr(F.lit(7), F.length(part) - 13)
        cut = F.instr(body, "\n")
        # Pairs of backslashes are set aside while the written line breaks are turned back.
        role = F.replace(unescape(body.substr(F.lit(1), cut - 1)), F.lit("\\\\"), F.lit("\0"))
        role = F.replace(F.replace(role, F.lit("\\n"), F.lit("\n")), F.lit("\0"), F.lit("\\"))
        text = body.substr(cut + 1, F.length(body))
        answer = part.substr(F.lit(4), F.length(part) - 7)
        is_answer = part.startswith("<s>")
        return F.struct(
            F.when(is_answer, ANSWERS).otherwise(role).alias("role"),
            unescape(F.when(is_answer, answer).otherwise(text)).alias("text"),
        )

    return F.transform(F.regexp_extract_all(formatted, F.lit(f"{_PROMPT}|{_ANSWER}"), F.lit(0)), turn)


def learned_text(formatted: Column, learned: Column) -> Column:
    """All text under the loss mask of a transcript, as it was said."""
    answers = F.transform(learned, lambda a: unescape(F.substring(formatted, (a["start"] + 1).cast("int"), a["length"].cast("int"))))
    return F.array_join(answers, "")
