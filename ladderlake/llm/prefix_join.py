"""Exact similarity join of sets through their rarest members.

All sets are put in one order, rarest members first.  Two sets of at least the
wanted similarity then share a member near the start of both, so documents meet
only under the members of their short prefixes.  Members that a whole region
shares come late and bring nobody together.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.sharing import share
from ladderlake.llm.storage import saved

#: Members known as frequent by every task, and in how many sets they are at least.
#: They only decide the order: with any order the join finds the same pairs.
MAX_FREQUENT, MIN_FREQUENT = 1 << 20, 16

Sets = Callable[[pa.RecordBatch], Iterator[np.ndarray]]


def _counts(sets: Sets):
    def run(batches):
        for batch in batches:
            members, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets(batch)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(members.view(np.int64)), pa.array(counts)], ["member", "n"])

    return run


def _prefixes(sets: Sets, frequent, percent: int):
    """The members of every set that a similar one can share first; ``short`` ones suffice for the smaller set."""

    def run(batches):
        members, counts = frequent()
        for batch in batches:
            found, sizes, places = [], [], []
            for values in sets(batch):
                size = len(values)
                values = values.view(np.int64)
                at = np.minimum(np.searchsorted(members, values), max(len(members) - 1, 0))
                often = np.where(members[at] == values, counts[at], 0) if len(members) else np.zeros(size, np.int64)
                length = size - (percent * size + 99) // 100 + 1 if size else 0
                found.append(values[np.lexsort((values, often))[:length]])
                sizes.append(size)
                places.append(np.arange(length))
            lengths = [len(prefix) for prefix in found]
            row = np.repeat(np.arange(len(found)), lengths)
            size, place = np.repeat(np.array(sizes, np.int64), lengths), np.concatenate([np.zeros(0, np.int64), *places])
            short = (size - place) * (100 + percent) >= 2 * percent * size
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([np.zeros(0, np.int64), *found])),
                    batch.column("doc_id").take(pa.array(row)),
                    batch.column("component").take(pa.array(row)),
                    pa.array(size),
                    pa.array(size - place),
                    pa.array(short),
                ],
                ["member", "doc_id", "component", "size", "left", "short"],
            )

    return run


def similar_pairs(documents: DataFrame, sets: Sets, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of documents of different components that may have the wanted Jaccard similarity.

    ``documents`` has ``doc_id, component`` and the columns from which ``sets``
    makes each row's sorted set of 64-bit members.  No similar pair between
    components is missing; pairs inside one are left out, as they are connected.
    """
    percent = round(100 * similarity)
    counts = documents.mapInArrow(_counts(sets), "member bigint, n bigint").groupBy("member").agg(F.sum("n").alias("n"))
    often = counts.filter(F.col("n") >= MIN_FREQUENT).orderBy(F.desc("n"), "member").limit(MAX_FREQUENT).toArrow().sort_by("member")
    frequent = share(documents.sparkSession, tuple(often.column(name).to_numpy() for name in ("member", "n")))
    columns = "member bigint, doc_id bigint, component bigint, size bigint, left bigint, short boolean"
    entries = saved(documents.mapInArrow(_prefixes(sets, frequent, percent), columns), "prefixes")

    # The largest component under a member is never paired with itself: only
    # what lies outside meets all, and the largest meets what lies outside.
    sizes = entries.groupBy("member", "component").agg(F.count("*").alias("n"), F.count_if("short").alias("n_short"))
    largest = sizes.groupBy("member").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("components"), F.sum("n_short").alias("n_short")
    )
    shared = entries.join(largest.filter("components > 1 AND n_short > 0").select("member", "largest"), "member")
    outside = F.col("component") != F.col("largest")
    side = lambda role, meets: shared.select(
        "member", F.explode(meets).alias("meets"), *[F.col(c).alias(f"{role}_{c}") for c in ("doc_id", "component", "size", "left", "short")]
    )
    smaller = side("s", F.array(F.when(outside, "all").otherwise("outside"))).filter("s_short")
    larger = side("l", F.when(outside, F.array(F.lit("all"), F.lit("outside"))).otherwise(F.array(F.lit("all"))))
    needed = percent * (F.col("s_size") + F.col("l_size"))
    reaches = lambda left: F.col(left) * (100 + percent) >= needed
    pairs = smaller.join(larger, ["member", "meets"]).filter(
        (F.col("s_component") != F.col("l_component"))
        & (F.struct("s_size", "s_doc_id") < F.struct("l_size", "l_doc_id"))
        & reaches("s_left")
        & reaches("l_left")
    )
    return pairs.select(F.least("s_doc_id", "l_doc_id").alias("a"), F.greatest("s_doc_id", "l_doc_id").alias("b")).distinct()
