"""Lines that repeat across documents, also with one word changed, added or left out.

Two lines are within one word of each other exactly if they become equal after
at most one word is deleted from each.  Every line therefore emits a key for
itself and for each such variant, and lines with a key in common meet.  Of
those, a line is within one word of the ones that lack the same place and of the
one that lacks nothing, so the earliest of each are all it must be compared with.

One changed word leaves the first or the last half of a line as it was, so only
lines that share such a half with another line need to emit variants.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlake.frames import evaluate_once
from ladderlake.llm.storage import rows_with_ids, saved
from ladderlake.llm.words import compute_once, words

#: Shorter lines repeat only word for word: with one word changed they are other lines.
MIN_WORDS = 8

#: Most line numbers that are sent to every task; beyond that, documents are shuffled to lose their lines.
MAX_BROADCAST_LINES = 10_000_000

_PRIME = (1 << 61) - 1

#: A line's place.  ``version`` is a hash of the whole text, so that texts with the same id stay apart.
_PLACE = ("doc_id", "version", "line_no")


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.xxhash64("text").alias("version"), "text")


def _hashes(line: Column) -> Column:
    return F.transform(words(F.lower(line)), lambda w: F.xxhash64(w))


def _half(n: Column) -> Column:
    """At most half of ``n`` words, rounded down to 4, 6, 8, 12, 16, 24 and so on.

    Neighbouring ``n`` mostly give the same number, so that few halves need a hash.
    """
    half = F.floor(n / 2)
    power = F.pow(F.lit(2), F.length(F.bin(half)) - 1)
    return F.when(half >= 1.5 * power, 1.5 * power).otherwise(power).cast("int")


def _halves(hashes: Column) -> Column:
    """Hashes of the first and last words that a line shares with any line within one word of it.

    The shorter of two such lines decides how many words these are, and may be one
    word shorter than this one.
    """
    n = F.size(hashes)
    lengths = F.array_distinct(F.array(_half(n), _half(n - 1)))
    ends = F.transform(
        lengths,
        lambda k: F.array(F.xxhash64(F.lit("first"), F.slice(hashes, 1, k)), F.xxhash64(F.lit("last"), F.slice(hashes, -k, k))),
    )
    return F.when(n >= MIN_WORDS, F.flatten(ends)).otherwise(F.array().cast("array<bigint>"))


def _variant_keys(hashes: Column) -> Column:
    """Keys of a line and, in the order of its words, of each variant that lacks one.

    A key is the sum of the hashes of neighbouring words, so a variant's key
    follows from the line's in a few steps, however long the line is.
    """
    pair = lambda a, b: F.pmod(F.xxhash64(a, b), F.lit(_PRIME))
    edge = F.array(F.lit(0).cast("long"))

    def keys(padded: Column) -> Column:
        n = F.size(padded)
        pairs = F.zip_with(F.slice(padded, 1, n - 1), F.slice(padded, 2, n), pair)
        total = F.aggregate(pairs, F.lit(0).cast("long"), lambda done, p: F.pmod(done + p, F.lit(_PRIME)))
        without = lambda whole, word, i: F.pmod(
            whole
            - pair(F.get(padded, i), word)
            - pair(word, F.get(padded, i + 2))
            + pair(F.get(padded, i), F.get(padded, i + 2)),
            F.lit(_PRIME),
        )
        return compute_once(
            total,
            lambda whole: F.concat(
                F.array(whole), F.transform(F.slice(padded, 2, n - 2), lambda word, i: without(whole, word, i))
            ),
        )

    return compute_once(F.concat(edge, hashes, edge), keys)


def within_one_word(x: Column, y: Column) -> Column:
    """Whether two arrays are equal up to one element that is changed, added or left out."""
    rest = lambda words, start: F.slice(words, start, F.size(words) + 1)
    differs = F.array_position(F.zip_with(x, y, lambda a, b: a.eqNullSafe(b)), False).cast("int")
    equal = lambda at: (
        (at == 0)
        | (rest(x, at + 1) == rest(y, at + 1))
        | (rest(x, at + 1) == rest(y, at))
        | (rest(x, at) == rest(y, at + 1))
    )
    return compute_once(differs, equal)


def _near_candidates(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """``at, hashes`` of the first occurrence of every line that shares a half with a different line."""
    halves = lines.select("line", *_PLACE, F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).filter("a <> b").select("half")
    met = rows_with_ids(halves, saved(shared, "shared-halves"), "half")
    firsts = met.groupBy("line").agg(F.min(F.struct(*_PLACE)).alias("place")).select("place.*")
    wanted = saved(firsts.groupBy("doc_id", "version").agg(F.collect_list("line_no").alias("wanted")), "contested-lines")
    texts = rows_with_ids(_texts(documents), wanted, "doc_id", "version", how="inner")
    chosen = compute_once(
        F.split("text", "\n"),
        lambda all_lines: F.transform("wanted", lambda i: F.struct(i.alias("line_no"), F.get(all_lines, i).alias("text"))),
    )
    split = texts.select("doc_id", "version", F.inline(chosen))
    hashed = evaluate_once(split, hashes=_hashes(F.col("text")))
    return saved(hashed.select(F.struct(*_PLACE, F.xxhash64("hashes").alias("line")).alias("at"), "hashes"), "line-words")


def find_near_lines(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Hashes of distinct lines with an earlier line within one word: ``line, earlier``."""
    texts = _near_candidates(documents, lines)
    # Place 0 is the line itself, place n its variant without the n-th word.
    variants = texts.select("at", F.posexplode(_variant_keys(F.col("hashes"))).alias("lacks", "key"))
    # Most variants are like no other: only hashes travel to find those that meet.
    line = F.col("at.line")
    shared = variants.groupBy("key").agg(F.min(line).alias("a"), F.max(line).alias("b")).filter("a <> b").select("key")
    met = saved(rows_with_ids(variants, saved(shared, "shared-variants"), "key"), "met-variants")
    earliest = met.groupBy("key").agg(
        F.min("at").alias("first"), F.min(F.when(F.col("lacks") == 0, F.col("at"))).alias("whole")
    )
    alike = met.groupBy("key", "lacks").agg(F.min("at").alias("same"), F.max("at").alias("last")).filter("same <> last")
    partners = [
        # A line that lacks nothing is within one word of every line it meets.
        met.join(earliest, "key").select("at", F.when(F.col("lacks") == 0, F.col("first")).otherwise(F.col("whole")).alias("partner")),
        met.filter("lacks > 0").join(alike, ["key", "lacks"]).select("at", F.col("same").alias("partner")),
    ]
    pairs = (
        partners[0]
        .union(partners[1])
        .filter("partner < at")
        .select(F.col("at.line").alias("line"), F.col("partner.line").alias("earlier"))
        .distinct()
    )
    left = texts.select(line.alias("line"), F.col("hashes").alias("x"))
    right = texts.select(line.alias("earlier"), F.col("hashes").alias("y"))
    near = pairs.join(left, "line").join(right, "earlier").filter(within_one_word(F.col("x"), F.col("y")))
    return near.groupBy("line").agg(F.min("earlier").alias("earlier"))


def find_repeated_lines(documents: DataFrame) -> DataFrame:
    """Per text with repeated lines ``doc_id, version, removed``, the numbers of those lines from 0.

    A line repeats when an earlier one, in order of document id and line number, has
    the same words or, from ``MIN_WORDS`` words on, is within one word of it.  Case and
    white space do not count, and lines without a word never repeat.
    """
    split = _texts(documents).select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("line_no", "text"))
    hashed = evaluate_once(split, hashes=_hashes(F.col("text"))).filter(F.size("hashes") > 0)
    lines = saved(
        hashed.select(*_PLACE, F.xxhash64("hashes").alias("line"), _halves(F.col("hashes")).alias("halves")), "lines"
    )
    near = saved(find_near_lines(documents, lines), "near-lines")
    firsts = lines.groupBy("line").agg(F.min(F.struct(*_PLACE)).alias("first"), F.max(F.struct(*_PLACE)).alias("last"))
    # Lines that occur in one place and are near no other stay, and take no part in the join.
    suspects = firsts.join(near, "line", "left").filter("first <> last OR earlier IS NOT NULL")
    suspects = saved(suspects.select("line", "first", F.col("earlier").isNotNull().alias("near")), "repeated-lines")
    repeated = rows_with_ids(lines.select(*_PLACE, "line"), suspects, "line", how="inner")
    return (
        repeated.filter(F.col("near") | (F.struct(*_PLACE) != F.col("first")))
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_set("line_no")).alias("removed"))
    )


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without repeated lines in ``text``, and with ``removed``, the numbers of those lines.

    Every line stays where it occurs first.  ``removed`` is empty for other
    documents, whose text is unchanged, null included.  Equal rows count as one
    document and all keep their lines; an empty table stays empty.
    """
    source = documents.drop("removed")
    found = saved(find_repeated_lines(source.select("doc_id", "text")), "removed-lines")
    amount = found.agg(F.sum(F.size("removed") + 2)).first()[0] or 0
    found = found.select(F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version"), F.col("removed").alias("_removed"))
    same = (source["doc_id"] == F.col("_doc_id")) & (F.xxhash64(source["text"]) == F.col("_version"))
    joined = source.join(F.broadcast(found) if amount <= MAX_BROADCAST_LINES else found, same, "left")
    kept = F.filter(F.split(source["text"], "\n"), lambda _, i: ~F.array_contains("_removed", i))
    text = F.when(F.col("_removed").isNull(), source["text"]).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias("text") if name == "text" else source[f"`{name}`"] for name in source.columns]
    return joined.select(*columns, F.coalesce("_removed", F.array().cast("array<int>")).alias("removed"))
