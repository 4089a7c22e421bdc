"""Quality rules: surface counts, and how much a text resembles trusted text.

Resemblance is a log-likelihood ratio of hashed word n-grams under two
multinomials, one of trusted documents and one of the whole corpus, divided by
the number of n-grams so that texts of any length compare.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlake.frames import evaluate_once
from ladderlake.llm.storage import rows_with_ids, saved
from ladderlake.llm.words import SPACES, WHITE_SPACE, compute_once, words

#: n-grams are counted in this many buckets, which bounds the table of weights.
BUCKETS = 1 << 15
#: Added to every bucket, so that unseen n-grams keep a finite ratio.
SMOOTHING = 1.0
#: Words of an n-gram: pairs, so that word order counts.
ORDER = 2
#: Share of trusted documents that may score below the threshold.
LOST = 0.005


def _word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def _ngrams(hashes: str, order: int) -> Column:
    """Hashes of the n-grams of ``order`` words in an array column of word hashes."""
    if order == 1:
        return F.col(hashes)
    window = lambda i: F.xxhash64(*[F.get(F.col(hashes), i + k) for k in range(order)])
    return F.transform(F.slice(hashes, order, F.size(hashes)), lambda _, i: window(i))


def count_repeated_window_words(texts: DataFrame, width: int = 3) -> DataFrame:
    """Add ``n_repeat_words``: words in windows of ``width`` words that a text holds twice or more.

    ``texts`` has an array column ``hashes`` of word hashes.  The hash of every
    window and its position share one number, hash first, so that equal windows
    are neighbours once the numbers are sorted.
    """
    n = F.size("hashes")
    # The lowest bits hold positions up to n, all others the hash.
    mask = F.negate(F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(n))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    # Texts without a repeated window, the most common case, have nothing to sort.
    keyed = F.transform(
        F.slice("windows", 1, F.when(repeats, F.size("windows")).otherwise(0)),
        lambda x, i: F.coalesce(x.bitwiseAND(F.col("mask")).bitwiseOR(i), F.lit(0).cast("long")),
    )
    following = F.transform(
        "sorted",
        lambda x, i: F.when(x.bitwiseXOR(F.get(F.col("sorted"), i + 1)).bitwiseAND(F.col("mask")) == 0, i),
    )

    def positions(pairs: Column) -> Column:
        repeated = F.array_union(pairs, F.transform(pairs, lambda i: i + 1))
        position = lambda i: F.get(F.col("sorted"), i).bitwiseAND(F.bitwise_not(F.col("mask")))
        return F.sort_array(F.transform(repeated, position))

    def covered(starts: Column) -> Column:
        reach = lambda at, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - at, F.lit(width)))
        return F.aggregate(F.transform(starts, reach), F.lit(0).cast("long"), lambda done, new: done + new)

    windows = evaluate_once(texts, mask=mask, windows=_ngrams("hashes", width))
    counted = compute_once(F.array_compact(following), lambda p: compute_once(positions(p), covered))
    return (
        windows.withColumn("sorted", F.sort_array(keyed))
        .withColumn("n_repeat_words", counted)
        .drop("mask", "windows", "sorted")
    )


def resemblance_weights(documents: DataFrame, trusted: DataFrame, order: int = ORDER) -> list[float]:
    """Per bucket, the log ratio of its share in trusted documents and in all documents.

    ``trusted`` holds the ids of trusted documents; both counts cover every text.
    """
    ids = saved(trusted.select("doc_id", F.lit(True).alias("trusted")).distinct(), "trusted-documents")
    flagged = rows_with_ids(documents.select("doc_id", "text"), ids, "doc_id", how="left")
    hashed = evaluate_once(flagged.select("trusted", "text"), hashes=_word_hashes(F.col("text")))
    counted = (
        hashed.select("trusted", F.explode(_ngrams("hashes", order)).alias("ngram"))
        .groupBy(F.pmod("ngram", F.lit(BUCKETS)).alias("bucket"))
        .agg(F.count("*").alias("raw"), F.count("trusted").alias("trusted"))
        .collect()
    )
    raw, good = [SMOOTHING] * BUCKETS, [SMOOTHING] * BUCKETS
    for row in counted:
        raw[row["bucket"]] += row["raw"]
        good[row["bucket"]] += row["trusted"]
    shift = math.log(sum(raw) / sum(good))
    return [math.log(g / r) + shift for g, r in zip(good, raw)]


def _resemblance(hashes: str, weights: Column, order: int) -> Column:
    """Mean log ratio of the n-grams of a text."""
    add = lambda done, g: done + F.get(weights, F.pmod(g, F.lit(BUCKETS)).cast("int"))
    return F.aggregate(_ngrams(hashes, order), F.lit(0.0), add) / F.greatest(F.size(hashes) - (order - 1), F.lit(1))


def score_documents(
    documents: DataFrame, trusted: DataFrame, min_score: "float | None" = None, order: int = ORDER
) -> DataFrame:
    """Surface counts of every document and whether it is kept.

    A document fails the base rule with under 50 words, or when more than half
    of its words lie in repeated three-word windows.  Others are kept if the
    mean log ratio of their n-grams of ``order`` words is at least
    ``min_score``, by default the score that all but ``LOST`` of the trusted
    documents reach.  A null text has no words and fails; repeated rows each get
    a result; without trusted documents the ratios say nothing and are left out.
    """
    known = not trusted.isEmpty()
    ratios = resemblance_weights(documents, trusted, order) if known else [0.0] * BUCKETS
    weights = F.split(F.lit(",".join(f"{w:.6g}" for w in ratios)), ",").cast("array<double>")
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    hashed = evaluate_once(
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")),
        hashes=_word_hashes(F.col("text")),
        word_chars=F.length(F.regexp_replace("text", SPACES, "")).cast("long"),
        n_symbols=F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long"),
        n_dup_lines=compute_once(lines, lambda l: F.size(l) - F.size(F.array_distinct(l))).cast("long"),
    ).drop("text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    scored = count_repeated_window_words(hashed).select(
        "doc_id",
        F.size("hashes").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        _resemblance("hashes", weights, order).alias("score"),
    )
    if min_score is None and known:
        scored = saved(scored, "quality-scores")
        reached = scored.filter("n_words >= 50").join(trusted, "doc_id", "left_semi")
        min_score = reached.agg(F.percentile_approx("score", LOST, 10_000)).first()[0]
    return scored.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("score") >= (min_score or 0.0))).alias("kept"),
        "score",
    )
