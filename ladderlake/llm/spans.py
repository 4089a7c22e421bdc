"""Where patterns match in a text, with DataFrame functions only."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,value:string>"


def locate(text: Column, hits: Column, pattern: str) -> Column:
    """Spans of ``hits``, the matches of ``pattern`` in ``text``, in code points with exclusive ends.

    The text between matches comes from splitting at the same pattern, so the
    offsets are running sums of the lengths of gaps and matches.
    """
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["hit"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["hit"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    found = F.aggregate(pairs, start, step, lambda done: done["spans"])
    return F.when(F.size(hits) > 0, found).otherwise(F.array().cast(f"array<{SPAN}>"))


def describe(spans: Column) -> Column:
    """``kind:start:end`` of spans with fields start, rank, end and kind, in that order, comma-joined."""
    return F.array_join(
        F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def overlaps(span: Column, others: Column) -> Column:
    """Whether ``span`` shares a character with any of ``others``."""
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))
