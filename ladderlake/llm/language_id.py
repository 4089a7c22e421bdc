"""Language identification by the nearest of several centroids per language.

Texts become normalised TF-IDF vectors of hashed three-byte sequences.  Each
language has a few centroids, so that unlike kinds of text in one language need
not share a centre.  Texts outside the fit show how far from them a language
reaches, and a text beyond that is rejected.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.sharing import share

#: Dimensions of the vectors.
DIMENSIONS = 4096
#: Documents that the centroids are learned from, over all languages, and centroids per language.
MAX_LEARNED, CENTROIDS = 4_000, 3
#: One in so many documents of a language is left out of its centroids and sets its limit instead.
LIMIT_FROM = 5
#: Share of a language's own texts that its limit may reject.
REJECTED = 0.005
#: ASCII characters other than letters count as a space.
_LETTERS = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def _vectors(texts: pa.Array) -> np.ndarray:
    """Counts of hashed three-byte sequences, a row for each text."""
    rows = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in zip(rows, texts.to_pylist()):
        data = _LETTERS[np.frombuffer(f" {text or ''} ".lower().encode("utf-8", "replace"), np.uint8)]
        for at in range(0, len(data) - 2, 1 << 20):
            part = data[at : at + (1 << 20) + 2]
            grams = (part[:-2] << np.uint32(16)) | (part[1:-1] << np.uint32(8)) | part[2:]
            hashed = (grams * np.uint32(0x9E3779B1)) >> np.uint32(20)
            hashed = hashed[(part[1:-1] != 32)]
            row += np.bincount(hashed, minlength=DIMENSIONS)
    return rows


def _unit(rows: np.ndarray) -> np.ndarray:
    """``rows`` scaled to length 1, in place."""
    rows /= np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-9)[:, None]
    return rows


def _weighted(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length 1 from counts, which are overwritten."""
    np.log1p(rows, out=rows)
    rows *= weights
    return _unit(rows)


def _cluster(rows: np.ndarray, count: int) -> np.ndarray:
    """Spherical k-means from evenly spaced rows."""
    centres = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)]
    for _ in range(10):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.stack([rows[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(len(centres))])
        centres = _unit(sums)
    return centres


class LanguageModel:
    """Centroids with their languages, and the least cosine that texts of a language have with them.

    A language with fewer than ``LIMIT_FROM`` texts has no limit.  The counts in ``rows``
    are overwritten: they are the largest thing that the driver ever holds.
    """

    def __init__(self, languages: list[str], rows: np.ndarray):
        self.weights = np.log((1 + len(rows)) / (1 + np.count_nonzero(rows, axis=0))).astype(np.float32) + 1
        _weighted(rows, self.weights)
        names = np.array(languages, dtype=object)
        self.names = sorted(set(languages))
        outside = np.zeros(len(rows), bool)
        for name in self.names:
            outside[np.flatnonzero(names == name)[LIMIT_FROM - 1 :: LIMIT_FROM]] = True
        centres = [_cluster(rows[(names == name) & ~outside], CENTROIDS) for name in self.names]
        self.owner = np.repeat(np.arange(len(centres)), [len(c) for c in centres])
        self.centres = np.concatenate(centres) if centres else np.zeros((0, DIMENSIONS), np.float32)
        cosines = [(rows[(names == name) & outside] @ self.centres.T).max(axis=1) for name in self.names]
        # The same text may differ in the last digits of its cosine.
        self.limits = np.array([np.quantile(c, REJECTED) - 1e-5 if len(c) else 0.0 for c in cosines])

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the language of the nearest centroid, and the cosine with it."""
        cosines = _weighted(_vectors(texts), self.weights) @ self.centres.T
        best = cosines.argmax(axis=1)
        return self.owner[best], np.clip(cosines[np.arange(len(best)), best], 0, 1)


def learn_languages(documents: DataFrame) -> LanguageModel:
    """Learn from documents with a non-null ``lang``, as many of each language where there are enough."""
    known = documents.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32))
    share = MAX_LEARNED / len(sizes)
    # A hash of the id picks the same documents every time, without sorting them.
    rates = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, share / n))])
    picked = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * rates[F.col("lang")])

    def count(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = [row.astype(np.uint16).tobytes() for row in np.minimum(_vectors(part.column("text")), 65535)]
                columns = [part.column("doc_id").cast(pa.int64()), part.column("lang"), pa.array(rows, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", "counts"])

    # The order in which tasks end must not decide what is learned.
    found = picked.select("doc_id", "text", "lang").mapInArrow(count, "doc_id bigint, lang string, counts binary").toArrow()
    order = np.argsort(found.column("doc_id").to_numpy(), kind="stable")
    rows = np.zeros((len(found), DIMENSIONS), np.float32)
    for row, at in zip(rows, order):
        row[:] = np.frombuffer(found.column("counts")[at].as_buffer(), np.uint16)
    languages = found.column("lang").to_pylist()
    del found
    return LanguageModel([languages[at] for at in order], rows)


def identify_languages(documents: DataFrame, learn_from: Column) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to ``documents``.

    The centroids come from rows where ``learn_from`` holds; predictions use
    the text alone.  ``score`` is the cosine with the nearest centroid.  A text
    that is null or has no letter is ``und`` with score 0 and not accepted, as
    is every text when nothing could be learned.  Texts far from every centroid
    keep the nearest language but are not accepted.  Repeated rows each get a result.
    """
    model = share(documents.sparkSession, learn_languages(documents.filter(learn_from)))

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        learned = model()
        for column in batches:
            names, scores, accepted = [], [], []
            for at in range(0, len(column), 256):
                part = [text or "" for text in column.iloc[at : at + 256]]
                if not learned.names:
                    names, scores, accepted = names + ["und"] * len(part), scores + [0.0] * len(part), accepted + [False] * len(part)
                    continue
                for text, language, score in zip(part, *learned.nearest(pa.array(part, pa.large_string()))):
                    letters = any(map(str.isalpha, text))
                    names.append(learned.names[language] if letters else "und")
                    scores.append(float(score) if letters else 0.0)
                    accepted.append(bool(letters and score >= learned.limits[language]))
            yield pd.DataFrame({"lang_pred": names, "score": scores, "accepted": accepted})

    return documents.withColumn("_found", predict("text")).select(
        *[F.col(f"`{name}`") for name in documents.columns if name not in ("lang_pred", "score", "accepted")], "_found.*"
    )
