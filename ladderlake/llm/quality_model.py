"""Quality classifier learned from graded ratings.

Cumulative-link regression: one set of weights over hashed words gives every
document a position on a line, and ordered thresholds cut that line into
grades.  The chance of reaching at least a grade selects documents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.hashing import text_blocks, word_hashes
from ladderlake.llm.sharing import share

#: Weights are shared by all features with the same hash among this many.
FEATURES = 1 << 18
#: The model is fitted on at most this many rated documents, chosen by the hash of their id.
MAX_RATED = 10_000
#: Passes of the fit and its step size.
STEPS, RATE = 150, 0.05
#: Features take part when they occur in so many rated documents, and in one grade so many
#: standard deviations more or less often than its share of all features.
MIN_DOCUMENTS, MIN_DEVIATION = 10, 6.0
#: Bytes at the end of a word that form a feature of their own.
SUFFIX = 3


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text, one text after the other, and their number per text."""
    words, ends = word_hashes(texts)
    suffixes, _ = word_hashes(texts, last=SUFFIX)
    owner = np.repeat(np.arange(len(ends), dtype=np.uint64), np.diff(ends, prepend=0))
    hashed = np.concatenate((words, ~suffixes)) % np.uint64(FEATURES)
    distinct = np.unique(np.tile(owner, 2) * np.uint64(FEATURES) + hashed)
    return (distinct % np.uint64(FEATURES)).astype(np.int32), np.bincount(
        (distinct // np.uint64(FEATURES)).astype(np.int64), minlength=len(ends)
    )


def _feature_rows(batches):
    for batch in batches:
        rows = []
        for texts in text_blocks(batch.column("text")):
            features, sizes = _features(texts)
            rows += [part.tobytes() for part in np.split(features, np.cumsum(sizes)[:-1])]
        yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(rows, pa.binary())], ["grade", "features"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _position(weights: np.ndarray, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0.0], np.cumsum(weights[features], dtype=np.float64)))
    ends = np.cumsum(sizes)
    return sums[ends] - sums[ends - sizes]


def _telling(features: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """Which features occur unevenly among grades; ``grades`` has the grade of each occurrence."""
    total, telling = np.bincount(features, minlength=FEATURES), np.zeros(FEATURES, bool)
    for grade in np.unique(grades):
        share = (grades == grade).mean()
        excess = np.bincount(features[grades == grade], minlength=FEATURES) - total * share
        telling |= np.abs(excess) > MIN_DEVIATION * np.sqrt(total * share * (1 - share))
    return telling & (total >= MIN_DOCUMENTS)


class GradeModel:
    """Weights and ascending thresholds; grades count from 0."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def tails(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Per text the chances of reaching grade 1, grade 2 and so on."""
        return _sigmoid(_position(self.weights, features, sizes)[:, None] - self.thresholds)


def fit_grades(documents: DataFrame, ratings: DataFrame) -> GradeModel:
    """Fit on ``ratings``, which holds ``doc_id`` and an integer ``grade`` from 0 up."""
    rated = ratings.filter("grade IS NOT NULL").select("doc_id", F.col("grade").cast("int"))
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_RATED)
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("grade", "text")
        .mapInArrow(_feature_rows, "grade int, features binary")
        .toArrow()
    )
    grades = rows.column("grade").to_numpy()
    top = int(grades.max(initial=1))
    parts = [np.frombuffer(x.as_buffer(), np.int32) for x in rows.column("features")]
    sizes = np.array([len(x) for x in parts], np.int64)
    features = np.concatenate([*parts, np.zeros(0, np.int32)])
    owner = np.repeat(np.arange(len(parts)), sizes)
    kept = _telling(features, grades[owner])[features]
    features, owner = features[kept], owner[kept]
    sizes = np.bincount(owner, minlength=len(parts))

    weights, gaps = np.zeros(FEATURES), np.concatenate(([-1.0], np.zeros(top - 1)))
    means = [np.zeros_like(weights), np.zeros_like(gaps)]
    squares = [np.zeros_like(weights), np.zeros_like(gaps)]
    for step in range(1, STEPS + 1 if len(parts) else 1):
        # Thresholds rise because each gap enters by its exponential.
        thresholds = np.cumsum(np.concatenate((gaps[:1], np.exp(gaps[1:]))))
        reach = _sigmoid(_position(weights, features, sizes)[:, None] - thresholds)
        reach = np.hstack((np.ones((len(parts), 1)), reach, np.zeros((len(parts), 1))))
        here, next_ = reach[np.arange(len(parts)), grades], reach[np.arange(len(parts)), grades + 1]
        chance = np.maximum(here - next_, 1e-9)
        slope = (1 - here - next_) / len(parts)
        down = np.bincount(grades, -here * (1 - here) / chance / len(parts), top + 2)[1 : top + 1]
        up = np.bincount(grades + 1, next_ * (1 - next_) / chance / len(parts), top + 2)[1 : top + 1]
        by_gap = np.cumsum((down + up)[::-1])[::-1] * np.concatenate(([1.0], np.exp(gaps[1:])))
        by_weight = np.bincount(features, slope[owner], FEATURES)
        for values, gradient, mean, square in zip((weights, gaps), (by_weight, by_gap), means, squares):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            values += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return GradeModel(weights.astype(np.float32), np.cumsum(np.concatenate((gaps[:1], np.exp(gaps[1:])))))


def grade_documents(documents: DataFrame, ratings: DataFrame, min_chance: float = 0.35) -> DataFrame:
    """Per document ``doc_id, expected_grade, top_chance, kept``.

    ``top_chance`` is the chance of the highest grade; documents with at least
    ``min_chance`` are kept.  A null or empty text has no features, so the
    thresholds alone decide; repeated rows each get a result.
    """
    model = share(documents.sparkSession, fit_grades(documents, ratings))

    def score(batches):
        for batch in batches:
            tails = np.concatenate([model().tails(*_features(texts)) for texts in text_blocks(batch.column("text"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(tails.sum(axis=1)), pa.array(tails[:, -1].astype(np.float64))],
                ["doc_id", "expected_grade", "top_chance"],
            )

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    scored = rows.mapInArrow(score, "doc_id bigint, expected_grade double, top_chance double")
    return scored.withColumn("kept", F.col("top_chance") >= min_chance)
