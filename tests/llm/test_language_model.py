"""The language model's scores against the same model in plain Python, which keeps its counts in dictionaries."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ladderlake.llm import language_model as model

END = None


def tokens(text):
    return [*re.findall("[^ \t-\r]+", (text or "").translate({c: c + 32 for c in range(65, 91)})), END]


def quantised(count):
    """The middle of the range of counts that share a level with ``count``."""
    level = 0
    while count and model.LEVEL**level <= count * (1 + 1e-9):
        level += 1
    return model.LEVEL ** (level - 0.5) if level else 0.0


def plain_scores(documents, held_out):
    words, pairs = Counter(), Counter()
    for doc_id, text in documents:
        if not held_out(doc_id):
            found = tokens(text)
            words.update(found)
            pairs.update(zip([END, *found], found))
    total = sum(words.values()) + len(words) + 1
    scores = {}
    for doc_id, text in documents:
        found = tokens(text)
        scores[doc_id] = sum(
            math.log10(
                model.BIGRAM_WEIGHT * min(1.0, quantised(pairs[a, b]) / max(quantised(words[a]), 1))
                + (1 - model.BIGRAM_WEIGHT) * (quantised(words[b]) + 1) / total
            )
            for a, b in zip([END, *found], found)
        )
    return scores


@pytest.mark.parametrize("room", [None, 3000, 1])
def test_scores_match_the_plain_model(spark, monkeypatch, room):
    """Also when the filter has room for the frequent n-grams only, or for hardly any."""
    if room:
        monkeypatch.setattr(model, "MAX_ENTRIES", room)
    choose = random.Random(2)
    vocabulary = [f"w{i}" for i in range(60)]
    documents = [(i, " ".join(choose.choices(vocabulary, range(60, 0, -1), k=choose.randint(1, 60)))) for i in range(120)]
    documents += [(200, None), (201, ""), (202, "W1  never\tseen w1"), (203, "w2 " * 3000)]
    table = spark.createDataFrame([(*d, 0.5) for d in documents], "doc_id long, text string, score double").repartition(3)
    found = model.score_documents(table, F.col("doc_id") % 7 == 2).collect()
    want = plain_scores(documents, lambda doc_id: doc_id % 7 == 2)
    assert len(found) == len(documents)
    # By chance the filter holds a count one level too high now and then.
    exact = [row["score"] == pytest.approx(want[row["doc_id"]], rel=1e-6, abs=1e-6) for row in found]
    assert sum(exact) >= 0.8 * len(found)
    assert all(row["score"] == pytest.approx(want[row["doc_id"]], rel=1e-2, abs=1e-6) for row in found)
