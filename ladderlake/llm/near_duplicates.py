"""Near-duplicate documents through a MinHash forest.

Every document gets a signature of minimum hashes.  The forest keeps several
orders of the documents, each sorted by another part of the signature.  The
longer the prefix that two documents share, the closer they stand, so taking the
nearest neighbours of an order looks as deep into the signature as that region
is dense.  Neighbours with similar sketches are candidates; whole shingle sets
confirm each link, and components follow from the links.

Where more documents crowd together than an order looks at, such as thousands of
texts from one template, an exact join on rare shingles finds the links between
the components that the forest left apart.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.components import connected_components
from ladderlake.llm.hashing import shingle_hashes, text_blocks, word_hashes
from ladderlake.llm.prefix_join import similar_pairs
from ladderlake.llm.storage import rows_with_ids, saved

#: Orders of the forest, and minimum hashes that each sorts by.
TREES, DEPTH = 20, 6
#: Minimum hashes that neighbours must share, so that chance neighbours fall away early.
MIN_PREFIX = 2
#: How many following documents of an order are looked at, and how many of them are kept.
REACH, KEPT = 16, 3
#: A document is crowded if that many orders have partners that were not looked at or kept.
#: Similar documents share a long enough prefix in nearly always more orders than that.
CROWDED = 4
#: How far below the threshold an estimated similarity may lie: three standard deviations.
SLACK = 0.16

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 1 << 32, TREES * DEPTH, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint64).astype(np.uint32)


def _signature(shingles: np.ndarray) -> np.ndarray:
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(TREES * DEPTH, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(least, (_FACTORS[:, None] * low[at : at + 2048] + _OFFSETS[:, None]).min(axis=1), out=least)
    return least


def _shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    for texts in text_blocks(batch.column("text")):
        words, ends = word_hashes(texts)
        start = 0
        for end in ends:
            yield shingle_hashes(words[start:end], size)
            start = end


def _sketches(size: int):
    def run(batches):
        for batch in batches:
            counts, classes, signatures = [], [], []
            for shingles in _shingle_sets(batch, size):
                counts.append(len(shingles))
                # Two independent sums name the set.
                classes.append(b"%d:%d" % (int(shingles.sum()), int((shingles * (shingles >> np.uint64(7))).sum())))
                signatures.append(_signature(shingles).astype(">u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(classes, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "class", "signature"],
            )

    return run


def _neighbours(similarity: float):
    """Pairs of close documents among sorted rows; the last rows of a batch are carried into the next.

    A row without ``b`` says that ``a`` has partners in the order ``tree`` that are not among the pairs.
    """
    width = 4 * DEPTH

    def run(batches):
        keys, sketches, ids = np.zeros((0, width + 1), np.uint8), np.zeros((0, TREES * DEPTH // 2), np.uint8), np.zeros(0, np.int64)
        for batch in batches:
            fixed = lambda name, n: np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint8).reshape(-1, n)
            old = len(ids)
            keys = np.concatenate((keys, fixed("key", width + 1)))
            sketches = np.concatenate((sketches, fixed("sketch", TREES * DEPTH // 2)))
            ids = np.concatenate((ids, batch.column("doc_id").to_numpy()))
            prefix = np.ascontiguousarray(keys[:, : 1 + 4 * MIN_PREFIX]).view(f"V{1 + 4 * MIN_PREFIX}").ravel()
            found, crowded = [], []
            for lag in range(1, min(REACH, len(ids) - 1) + 1):
                # Pairs among carried rows were found with the batch before.
                first = max(0, old - lag)
                near = first + np.flatnonzero(prefix[first:-lag] == prefix[first + lag :])
                alike = (sketches[near] == sketches[near + lag]).mean(axis=1)
                keep = alike >= similarity - SLACK
                found.append((near[keep], near[keep] + lag, alike[keep]))
                if lag == REACH:
                    crowded += [near, near + lag]
            if found:
                left, right, alike = map(np.concatenate, zip(*found))
                order = np.lexsort((-alike, left))
                left, right = left[order], right[order]
                rank = np.arange(len(left)) - np.searchsorted(left, left)
                crowded = np.unique(np.concatenate([*crowded, left[rank >= KEPT], right[rank >= KEPT]]))
                left, right = ids[left[rank < KEPT]], ids[right[rank < KEPT]]
                a = np.concatenate((np.minimum(left, right), ids[crowded]))
                b = pa.concat_arrays([pa.array(np.maximum(left, right)), pa.nulls(len(crowded), pa.int64())])
                tree = np.concatenate((np.zeros(len(left), np.int16), keys[crowded, 0].astype(np.int16)))
                yield pa.RecordBatch.from_arrays([pa.array(a), b, pa.array(tree)], ["a", "b", "tree"])
            keys, sketches, ids = keys[-REACH:], sketches[-REACH:], ids[-REACH:]

    return run


def _sets(size: int):
    def run(batches):
        for batch in batches:
            sets = [shingles.tobytes() for shingles in _shingle_sets(batch, size)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.large_binary())], ["doc_id", "shingles"])

    return run


def _confirm(similarity: float):
    percent = round(100 * similarity)

    def run(batches):
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate((x, y)), kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _confirmed(docs: DataFrame, pairs: DataFrame, size: int, similarity: float) -> DataFrame:
    """The stored ``pairs`` whose whole shingle sets are similar enough."""
    candidates = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidates")
    sets = rows_with_ids(docs, candidates, "doc_id").mapInArrow(_sets(size), "doc_id bigint, shingles binary")
    left = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
    both = left.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
    return saved(both.select("a", "b", "x", "y").mapInArrow(_confirm(similarity), "a bigint, b bigint"), "confirmed-links")


def find_near_duplicates(documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Per document ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when the Jaccard similarity of their sets of
    ``shingle_words``-word shingles is at least ``similarity``;
    ``component_id`` is the smallest id that links reach, and only the document
    with that id is kept.  Case of A-Z does not count.  A text without words,
    or null, is linked with nothing; repeated rows each get a result.
    """
    docs = documents.select("doc_id", "text")
    sketch = "doc_id bigint, n_shingles bigint, class binary, signature binary"
    sketches = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_sketches(shingle_words), sketch), "sketches")
    classes = sketches.filter("n_shingles > 0").groupBy("class", "n_shingles").agg(F.min("doc_id").alias("first"))
    firsts = sketches.join(classes.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")

    # One byte of every second minimum hash suffices to estimate similarity.
    sketch_bytes = F.concat(*[F.substring("signature", 8 * k + 4, 1) for k in range(TREES * DEPTH // 2)])
    trees = F.array(
        *[F.concat(F.unhex(F.lit(f"{t:02x}")), F.substring("signature", 4 * DEPTH * t + 1, 4 * DEPTH)) for t in range(TREES)]
    )
    forest = firsts.select("doc_id", sketch_bytes.alias("sketch"), F.explode(trees).alias("key"))
    ordered = forest.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
    found = saved(ordered.mapInArrow(_neighbours(similarity), "a bigint, b bigint, tree smallint").distinct(), "neighbours")
    links = _confirmed(docs, found.filter("b IS NOT NULL").select("a", "b"), shingle_words, similarity)
    components = connected_components(links)

    crowded = found.filter("b IS NULL").groupBy(F.col("a").alias("doc_id")).count().filter(F.col("count") >= CROWDED)
    known = components.withColumnRenamed("node", "doc_id")
    crowded = saved(crowded.join(known, "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("component")), "crowded")
    if not crowded.isEmpty():
        members = rows_with_ids(docs, crowded, "doc_id", how="inner")
        between = saved(similar_pairs(members, partial(_shingle_sets, size=shingle_words), similarity), "crowded-pairs")
        further = _confirmed(docs, between, shingle_words, similarity)
        components = connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(further))

    labelled = classes.join(components.withColumnRenamed("node", "first"), "first", "left").select(
        "class", "n_shingles", F.coalesce("component", "first").alias("component")
    )
    component = F.coalesce("component", "doc_id")
    return sketches.join(labelled, ["class", "n_shingles"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )
