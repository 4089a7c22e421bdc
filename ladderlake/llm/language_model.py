"""Bigram language model whose counts live in a log-frequency Bloom filter.

An n-gram seen c times enters the filter once for every level up to the
logarithm of c.  Asking for level after level until one is missing gives the
count back to within the quantisation, so the filter holds counts of any size
in a few bits each.  Its size follows the corpus up to a bound; beyond that, it
keeps the frequent n-grams, and the counts of all others are joined.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.hashing import mix, text_blocks, word_hashes
from ladderlake.llm.storage import saved

#: Counts of one level lie within this factor.
LEVEL = 1.5
#: Probes per level, and bits of the filter for each entry: a full one gives about one n-gram in 60 a level too many.
PROBES, BITS_PER_ENTRY = 3, 12

#: The probes of so many levels of an n-gram lie in one 64-bit word, which is read once.
GROUP = 4
#: The filter is kept in blocks that are built apart, 64 KiB each: 1 MiB at least and 128 MiB at most.
BLOCK_BITS, MIN_BLOCKS, MAX_BLOCKS = 1 << 19, 1 << 4, 1 << 11
#: Levels of all n-grams together that the filter has room for.
MAX_ENTRIES = MAX_BLOCKS * BLOCK_BITS // BITS_PER_ENTRY
#: Exact counts of this many of the most frequent words go to every task; others are joined.
MAX_COMMON_WORDS = 1_000_000
#: Share of a word's probability that its predecessor decides.
BIGRAM_WEIGHT = 0.05
_END = np.uint64(0x5EED0FE2D0C0FFEE)
_ONE = np.uint64(1)

#: Bits that an entry sets in its word, for each level of a group and 12 bits of the n-gram's hash.  The levels
#: of an n-gram share no bit, so that a count never looks larger on its own account.
_MASKS = np.bitwise_or.reduce(
    _ONE << np.argsort(np.random.default_rng(3).random((1 << 12, 64)))[:, : PROBES * GROUP].astype(np.uint64).T.reshape(PROBES, GROUP, -1)
)

_WORDS = BLOCK_BITS // 64


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Even hashes of words and of each text's end, odd hashes of bigrams, and tokens per text."""
    words, ends = word_hashes(texts)
    tokens = np.insert(words, ends, _END) & ~_ONE
    before = np.concatenate(([_END & ~_ONE], tokens[:-1]))
    return tokens, mix(before ^ mix(tokens)) | _ONE, np.diff(ends, prepend=0) + 1


def _count_ngrams(batches):
    held = []
    for batch in batches:
        for texts in text_blocks(batch.column("text")):
            held += _tokens(texts)[:2]
            if sum(map(len, held)) > 4_000_000:
                yield _counted(held)
                held = []
    if held:
        yield _counted(held)


def _counted(hashes: list[np.ndarray]) -> pa.RecordBatch:
    ngrams, counts = np.unique(np.concatenate(hashes), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(ngrams.view(np.int64)), pa.array(counts)], ["ngram", "n"])


def _levels(counts: np.ndarray) -> np.ndarray:
    return (np.log(counts) / math.log(LEVEL) + 1e-9).astype(np.int64) + 1


def _probes(ngrams: np.ndarray, group: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each n-gram's word within its block for a group of levels, and its bits there for each level."""
    hashes = mix(ngrams + np.uint64(group))
    pattern = (hashes >> np.uint64(20)).astype(np.int64) & 0xFFF
    return hashes.astype(np.int64) & (_WORDS - 1), [masks[pattern] for masks in _MASKS]


def _build_block(rows: pa.Table) -> pa.Table:
    """Bits of one block from its ``block, ngram, n``."""
    block = np.zeros(_WORDS, np.uint64)
    ngrams = rows.column("ngram").to_numpy().view(np.uint64)
    levels = _levels(rows.column("n").to_numpy())
    for group in range(-(-int(levels.max()) // GROUP)):
        ngrams, levels = ngrams[levels > GROUP * group], levels[levels > GROUP * group]
        words, masks = _probes(ngrams, group)
        for k, mask in enumerate(masks):
            chosen = levels > GROUP * group + k
            np.bitwise_or.at(block, words[chosen], mask[chosen])
    return pa.table({"block": rows.column("block")[:1], "bits": pa.array([block.tobytes()], pa.binary())})


class CountFilter:
    """Quantised n-gram counts behind membership probes."""

    def __init__(self, blocks: np.ndarray):
        self.blocks = blocks

    def levels(self, ngrams: np.ndarray) -> np.ndarray:
        """Level of each n-gram's count; 0 where the filter holds none."""
        levels = np.zeros(len(ngrams), np.int64)
        at, group, words = np.arange(len(ngrams)), 0, self.blocks.reshape(-1)
        start = _block(ngrams, len(self.blocks)) * _WORDS
        while len(at):
            places, masks = _probes(ngrams[at], group)
            held = words[start[at] + places]
            present, found = np.ones(len(at), bool), np.zeros(len(at), np.int64)
            for mask in masks:
                present &= held & mask == mask
                found += present
            levels[at] += found
            at, group = at[present], group + 1
        return levels


def _block(ngrams: np.ndarray, blocks: int) -> np.ndarray:
    return ((ngrams >> np.uint64(20)) % np.uint64(blocks)).astype(np.int64)


def _chances(word: np.ndarray, before: np.ndarray, bigram: np.ndarray, tokens: int, types: int) -> np.ndarray:
    """Log10 probability of words after others, from the levels of both and of the bigram."""
    word, before, bigram = (np.where(levels > 0, LEVEL ** (levels - 0.5), 0.0) for levels in (word, before, bigram))
    together = np.minimum(1.0, bigram / np.maximum(before, 1))
    return np.log10(BIGRAM_WEIGHT * together + (1 - BIGRAM_WEIGHT) * (word + 1) / (tokens + types + 1))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(values))


def _score_batches(
    counts: CountFilter, common: np.ndarray, common_counts: np.ndarray, rarest: int, tokens: int, types: int
):
    """Per text the sums over what is known here, and what must be joined.

    ``rare`` are words whose exact counts are missing.  ``open`` are word,
    predecessor and bigram of each place whose bigram has no level from
    ``rarest`` on in the filter, and ``levels`` what the filter holds of them.
    """

    # The first word of a text follows the end of one.
    before_text = _END & ~_ONE

    def run(batches):
        # Lower levels are chance hits: the filter holds only n-grams from ``rarest`` on.
        sure = lambda levels: np.where(levels >= rarest, levels, 0)
        end = sure(counts.levels(np.array([before_text])))
        for batch in batches:
            done = 0
            # Results leave in blocks, so that a batch of long texts never needs its places all at once.
            for texts in text_blocks(batch.column("text")):
                words, bigrams, sizes = _tokens(texts)
                starts = np.cumsum(sizes) - sizes
                distinct, where = np.unique(words, return_inverse=True)
                slot = np.minimum(np.searchsorted(common, distinct), len(common) - 1)
                exact = np.where(common[slot] == distinct, common_counts[slot], 0)
                word, bigram = sure(counts.levels(distinct))[where], sure(counts.levels(bigrams))
                before = np.concatenate((end, word[:-1]))
                chance = _chances(word, before, bigram, tokens, types)
                missing = (bigram == 0) & (rarest > 1)
                unknown = exact[where] == 0
                previous = np.concatenate(([before_text], words[:-1]))
                places = np.stack((words, previous, bigrams), 1)[missing].ravel().view(np.int64)
                held = np.stack((word, before, bigram), 1)[missing].ravel().astype(np.int8)
                missed = 3 * np.add.reduceat(missing.astype(np.int64), starts)
                columns = [
                    pa.array(sizes),
                    pa.array(np.add.reduceat((exact > 0)[where].astype(np.int64), starts)),
                    pa.array(np.add.reduceat(np.log10(exact + 1.0)[where], starts)),
                    pa.array(np.add.reduceat(np.where(missing, 0.0, chance), starts)),
                    _lists(words[unknown].view(np.int64), np.add.reduceat(unknown.astype(np.int64), starts)),
                    _lists(places, missed),
                    _lists(held, missed),
                ]
                ids = batch.select(["doc_id", "held_out"]).slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [*ids.columns, *columns],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base", "score", "rare", "open", "levels"],
                )

    return run


def _score_open(tokens: int, types: int):
    """Per row the sum over its open places, with the joined counts ``found`` of their n-grams."""

    def run(batches):
        for batch in batches:
            sums = []
            for places, levels, found in zip(batch.column("open"), batch.column("levels"), batch.column("found")):
                places, levels = places.values.to_numpy(), levels.values.to_numpy().astype(np.int64)
                if found.is_valid and len(found):
                    ngrams, n = (found.values.field(name).to_numpy() for name in ("ngram", "n"))
                    order = np.argsort(ngrams)
                    slot = order[np.minimum(np.searchsorted(ngrams, places, sorter=order), len(order) - 1)]
                    levels = np.where((levels == 0) & (ngrams[slot] == places), _levels(n)[slot], levels)
                sums.append(float(_chances(*levels.reshape(-1, 3).T, tokens, types).sum()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sums, pa.float64())], ["row", "late"])

    return run


def _largest_counts(histogram: dict[int, int], most: int) -> int:
    """Smallest level from which on there are at most ``most`` n-grams."""
    total = 0
    for level in sorted(histogram, reverse=True):
        total += histogram[level]
        if total > most:
            return level + 1
    return 1


def score_documents(documents: DataFrame, held_out) -> DataFrame:
    """Log10 probabilities of every document: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from documents where the column ``held_out`` is false.
    Tokens are words with A-Z in lower case, and one end per text; a null text is
    only an end.  ``base_score`` uses add-one smoothed exact word counts, ``score``
    quantised counts of words and bigrams, in the filter or joined.  Repeated rows each get a result.
    Without training documents every token is as likely as any other.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text", held_out.alias("held_out"))
    partial = rows.filter("NOT held_out").select("text").mapInArrow(_count_ngrams, "ngram bigint, n bigint")
    is_word = F.col("ngram").bitwiseAND(F.lit(1).cast("long")) == 0
    ngrams = saved(partial.groupBy("ngram").agg(F.sum("n").alias("n")), "ngrams")
    level = (F.log("n") / math.log(LEVEL) + 1e-9).cast("int") + 1
    sizes = (
        ngrams.groupBy(level.alias("level"), is_word.alias("word")).agg(F.count("*").alias("types"), F.sum("n").alias("tokens")).collect()
    )
    types = sum(x["types"] for x in sizes if x["word"])
    tokens = sum(x["tokens"] for x in sizes if x["word"])

    entries = {}
    for x in sizes:
        entries[x["level"]] = entries.get(x["level"], 0) + x["types"] * x["level"]
    rarest = _largest_counts(entries, MAX_ENTRIES)
    wanted = sum(n for lowest, n in entries.items() if lowest >= rarest) * BITS_PER_ENTRY
    blocks = max(MIN_BLOCKS, -(-wanted // BLOCK_BITS))
    block = F.pmod(F.shiftrightunsigned("ngram", 20), F.lit(blocks)).cast("int")
    built = (
        ngrams.filter(level >= rarest)
        .select(block.alias("block"), "ngram", "n")
        .groupBy("block")
        .applyInArrow(_build_block, "block int, bits binary")
    )
    table = np.zeros((blocks, _WORDS), np.uint64)
    for row in built.toLocalIterator():
        table[row["block"]] = np.frombuffer(row["bits"], np.uint64)

    frequent = _largest_counts({x["level"]: x["types"] for x in sizes if x["word"]}, MAX_COMMON_WORDS)
    common = ngrams.filter(is_word & (level >= frequent)).toArrow()
    keys, exact = common.column("ngram").to_numpy().view(np.uint64), common.column("n").to_numpy()
    order = np.argsort(keys)
    keys, exact = (keys[order], exact[order]) if len(keys) else (np.zeros(1, np.uint64), np.zeros(1, np.int64))

    model = documents.sparkSession.sparkContext.broadcast((table, keys, exact))
    score = lambda batches: _score_batches(CountFilter(model.value[0]), *model.value[1:], rarest, tokens, types)(batches)
    schema = (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base double, score double,"
        " rare array<bigint>, open array<bigint>, levels array<tinyint>"
    )
    scored = saved(rows.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "scored")
    others = ngrams.filter(is_word & (level < frequent))
    rare = (
        scored.select("row", F.explode("rare").alias("ngram"))
        .join(others, "ngram")
        .groupBy("row")
        .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("gain"))
    )
    if rarest > 1:
        unseen = F.filter("open", lambda _, i: F.get("levels", i) == 0)
        found = (
            scored.select("row", F.explode(F.array_distinct(unseen)).alias("ngram"))
            .join(ngrams.filter(level < rarest), "ngram")
            .groupBy("row")
            .agg(F.collect_list(F.struct("ngram", "n")).alias("found"))
        )
        waiting = scored.filter(F.size("open") > 0).select("row", "open", "levels").join(found, "row", "left")
        late = waiting.mapInArrow(_score_open(tokens, types), "row bigint, late double")
        scored = scored.join(late, "row", "left").withColumn("score", F.col("score") + F.coalesce("late", F.lit(0.0)))
    zero = F.lit(0)
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", zero)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("gain", F.lit(0.0)) - F.col("n_tokens") * math.log10(tokens + types + 1)).alias("base_score"),
        "score",
    )
