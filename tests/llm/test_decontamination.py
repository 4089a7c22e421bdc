"""Benchmark questions in documents: renamed, re-parameterised, short, or merely similar."""

import pytest

from ladderlake.llm.decontamination import find_leaks

QUESTION = "Tom has 5 red apples. Tom eats 2 of them. Tom buys 3 pears. How many fruits now?"
GERMAN = "Der Zug von Berlin nach Hamburg hat Anna und Otto aus Dresden am Morgen mitgenommen"


@pytest.mark.parametrize("item, text, found", [
    (QUESTION, QUESTION, True),
    (QUESTION, "Question: " + QUESTION.replace("Tom", "Anna") + " Think.", True),
    (QUESTION, QUESTION.replace("Tom", "Anna").replace("5", "17").replace("2", "4"), True),
    # The same person must stay the same person.
    (QUESTION, "Anna has 5 red apples. Tom eats 2 of them. Eve buys 3 pears. How many fruits now?", False),
    (QUESTION, "Tom has a red car. He eats apples and buys pears for many people in the town.", False),
    # Mostly capitalised words: found word for word, and not with all of them changed.
    (GERMAN, f"Heute: {GERMAN}.", True),
    (GERMAN, "Der Bus von Kiel nach Bremen hat Ida und Paul aus Ulm am Abend vergessen", False),
    ("What is the capital of France?", "He asked: What is the capital of France? Nobody knew.", True),
    ("What is the capital of France?", "He asked: What is the capital of Spain? Nobody knew.", False),
    ("Which river is longest", "He asked: Which river is longest", True),
    ("Which river is longest", "He asked: Which river is deepest here", False),
    ("Why not", "Why not", False),
    (None, None, False), ("", "", False),
])
def test_questions(spark, item, text, found):
    documents = spark.createDataFrame([(1, text, 0), (2, "Nothing of interest stands in this text, whoever reads it.", 0)], "doc_id long, text string, at int")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    leaks = [(r.doc_id, r.item_id) for r in find_leaks(documents, benchmark).collect()]
    assert leaks == ([(1, 7)] if found else [])
