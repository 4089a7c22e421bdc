"""Verdicts on single spans that no fixed rule decides.  All numbers and keys are made up."""

import random

from ladderlake.llm.personal_data import find_personal_data
from ladderlake.llm.quality_rules import score_documents
from ladderlake.llm.secret_scan import scan_secrets

SCHEMA = "doc_id long, text string, source string"


def spans(spark, find, texts):
    table = spark.createDataFrame([(i, text, "s") for i, text in enumerate(texts)], SCHEMA)
    return [r.spans for r in sorted(find(table).collect(), key=lambda r: r.doc_id)]


def test_numbers_of_one_shape_get_different_verdicts(spark):
    orders = [f"your order number 212-555-{1000 + i} has left" for i in range(40)]
    calls = [f"please call 212-555-{2000 + i} today" for i in range(10)]
    found = spans(spark, find_personal_data, orders + calls + ["please call 812 44 9999 today", "order number 812 44 9999"])
    assert not any(found[:40]) and all(found[40:51]) and not found[51]


def test_paths_and_slugs_are_no_secrets(spark):
    texts = ["usr/local/lib/python3/dist-packages/numpy", "covid-19-vaccination-schedule", "key Zk3vQ8xLw2Rt7Yp5Bn1Md"]
    assert spans(spark, scan_secrets, texts) == ["", "", "opaque:4:25"]


def test_shuffled_words_score_lower(spark):
    choose = random.Random(1)
    phrases = ["the old wall stands", "near a quiet river", "where seven birds watch", "over the lazy dog"]
    texts = [" ".join(choose.choice(phrases) for _ in range(25)) for _ in range(60)]
    shuffled = [" ".join(choose.sample(text.split(), len(text.split()))) for text in texts[:20]]
    table = spark.createDataFrame([(i, text, "s") for i, text in enumerate(texts + shuffled)], SCHEMA)
    rows = score_documents(table, table.filter("doc_id < 60").select("doc_id")).collect()
    assert min(r.score for r in rows if r.doc_id < 60) > max(r.score for r in rows if r.doc_id >= 60)
