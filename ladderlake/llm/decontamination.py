"""Benchmark questions in documents, also with other numbers, names and units.

Texts become templates in which every number, unit and name is a placeholder.
Windows of a template that also occur in a benchmark item are matches.  What
stands in the placeholders must then correspond one to one along the passage, as
it does when a question was merely given other parameters.  Windows that are
hardly more than placeholders must match word for word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlake.frames import evaluate_once
from ladderlake.llm.storage import MAX_BROADCAST_IDS, rows_with_ids, saved

#: Words of a window, and of the shorter windows that find candidates.
WINDOW, ANCHOR = 8, 4
#: Windows with fewer words besides placeholders are compared word for word.
MIN_LITERAL = 5
NUMBER, UNIT, NAME = "<n>", "<u>", "<a>"
#: Units of measure and money that may follow a number.
UNITS = "mm|cm|m|km|inch|inches|feet|miles|g|kg|lb|pounds|ml|l|liters|seconds|minutes|hours|days|weeks|years|dollars|euros|cents|percent"


def _templates(text: Column) -> tuple[Column, Column]:
    """Words of a text, and the same words with placeholders, case and punctuation removed."""
    plain = F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " "))
    numbers = F.regexp_replace(plain, r"[0-9][0-9.,:/]*+", NUMBER)
    units = F.regexp_replace(numbers, rf"(?<={NUMBER} )(?:{UNITS})(?![\p{{L}}\p{{N}}])", UNIT)
    # Any capitalised word may be a name.  One that merely starts a sentence is the same in both texts.
    names = F.regexp_replace(units, r"(?<![\p{L}\p{N}<'-])\p{Lu}[\p{L}'-]*+", NAME)
    bare = F.lower(F.regexp_replace(names, r"[^\p{L}\p{M}<> ]++", ""))
    return F.split(plain, " "), F.split(bare, " ")


def _hashes(template: Column) -> Column:
    return F.transform(template, lambda w: F.xxhash64(w))


def _bare(word: Column) -> Column:
    return F.regexp_replace(F.lower(word), r"[^\p{L}\p{M}\p{N}]++", "")


def _window_hashes(hashes: str, width: int) -> Column:
    window = lambda i: F.xxhash64(*[F.get(F.col(hashes), i + k) for k in range(width)])
    return F.transform(F.slice(hashes, width, F.size(hashes)), lambda _, i: window(i))


def _windows(texts: DataFrame, key: str, widths: list[int]) -> DataFrame:
    """``key, at, width, window, slots``: each window with the words that stand in its placeholders."""
    words, template = _templates(F.col("text"))
    parsed = evaluate_once(texts.select(key, "text"), words=words, template=template).drop("text")
    parsed = evaluate_once(parsed, hashes=_hashes(F.col("template")))
    held = F.zip_with("words", "template", lambda w, t: F.when(t.isin(NUMBER, UNIT, NAME), _bare(w)))

    def windows(width: int) -> Column:
        def window(template: Column, i: Column) -> Column:
            slots = F.array_compact(F.slice(F.col("held"), i + 1, width))
            # Where hardly any word is left, the placeholders' words become part of the window itself.
            literal = F.size(slots) > width - min(MIN_LITERAL, width - 1)
            return F.struct(
                F.lit(width).alias("width"),
                i.alias("at"),
                F.when(literal, F.xxhash64(template, slots)).otherwise(template).alias("window"),
                slots.alias("slots"),
            )

        return F.transform(_window_hashes("hashes", width), window)

    found = evaluate_once(parsed, held=held).select(key, F.explode(F.concat(*map(windows, widths))).alias("w"))
    return found.select(key, "w.*")


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, passages, windows, verbatim``.

    ``passages`` counts the places where an item occurs, ``windows`` the matched
    windows of ``WINDOW`` words, and ``verbatim`` tells whether some passage
    kept all numbers, names and units.  An item of ``ANCHOR`` to ``WINDOW`` words is
    searched whole; still shorter ones, null and empty texts match nothing.  Rows that
    repeat an id count as one text.
    """
    known = benchmark.filter("item_id IS NOT NULL")
    length = F.size(_templates(F.col("text"))[0])
    short = known.select(length.alias("n")).filter(F.col("n").between(ANCHOR, WINDOW - 1)).distinct()
    widths = sorted({WINDOW, *(row["n"] for row in short.collect())})
    sized = known.select("item_id", "text", F.least(length, F.lit(WINDOW)).alias("n")).filter(F.col("n") >= ANCHOR)
    items = saved(
        _windows(sized, "item_id", widths)
        .join(sized.select("item_id", F.col("n").alias("width")).distinct(), ["item_id", "width"], "left_semi")
        .distinct(),
        "benchmark-windows",
    )

    hashed = lambda texts: evaluate_once(texts, hashes=_hashes(_templates(F.col("text"))[1])).drop("text")
    anchors = saved(
        hashed(benchmark.select("text")).select(F.explode(_window_hashes("hashes", ANCHOR)).alias("anchor")).distinct(),
        "benchmark-anchors",
    )
    small = anchors.count() <= MAX_BROADCAST_IDS
    grams = hashed(documents.select("doc_id", "text")).select(
        "doc_id", F.explode(_window_hashes("hashes", ANCHOR)).alias("anchor")
    )
    candidates = saved(
        grams.join(F.broadcast(anchors) if small else anchors, "anchor", "left_semi").select("doc_id").distinct(),
        "leak-candidates",
    )

    found = _windows(rows_with_ids(documents.select("doc_id", "text"), candidates, "doc_id"), "doc_id", widths).distinct()
    theirs = items.select("item_id", "width", "window", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))
    matches = found.join(theirs, ["width", "window"]).select(
        "doc_id",
        "item_id",
        "window",
        # Windows of one passage are as far into it as into the item.
        (F.col("at") - F.col("item_at")).alias("shift"),
        F.arrays_zip("item_slots", "slots").alias("pairs"),
    )
    # An item has few placeholders, so these sets are small.
    pairs = F.array_distinct(F.flatten(F.collect_set("pairs")))
    passages = matches.groupBy("doc_id", "item_id", "shift").agg(
        pairs.alias("pairs"), F.count_distinct("window").alias("windows")
    )
    one_to_one = (F.size(F.array_distinct("pairs.item_slots")) == F.size("pairs")) & (
        F.size(F.array_distinct("pairs.slots")) == F.size("pairs")
    )
    return (
        passages.filter(one_to_one)
        .groupBy("doc_id", "item_id")
        .agg(
            F.count("*").alias("passages"),
            F.sum("windows").alias("windows"),
            F.max(F.forall("pairs", lambda p: p["item_slots"] == p["slots"])).alias("verbatim"),
        )
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` in which no benchmark item was found."""
    leaks = find_leaks(documents, benchmark).select("doc_id").distinct()
    return documents.join(leaks, "doc_id", "left_anti")
