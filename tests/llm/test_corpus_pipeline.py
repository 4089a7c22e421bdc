"""Each stage of the corpus pipeline on small made-up documents, odd and repeated rows included."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, source string, lang string, text string, count long, component long"


def sentence(rng, size=40):
    return " ".join(f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.randrange(1000)}" for _ in range(size))


def table(spark, texts):
    return spark.createDataFrame([(i, "s", "en", text, 1, 2) for i, text in texts], SCHEMA)


def stage(spark, name, docs, root=""):
    found = dict(corpus_pipeline.STAGES)[name](spark, docs, root)
    assert found.columns == docs.columns
    return sorted((r["doc_id"], r["text"]) for r in found.collect())


def test_near_duplicates_leave_one_row(spark):
    rng = random.Random(3)
    first, second = sentence(rng, 100), sentence(rng)
    texts = [(1, first), (1, first), (2, first), (3, first + " more"), (4, second), (None, sentence(rng))]
    assert stage(spark, "near_dedup", table(spark, texts)) == [(1, first), (4, second)]


def test_repeated_lines_go_and_clean_documents_stay(spark):
    rng = random.Random(4)
    line, own = sentence(rng), sentence(rng)
    assert stage(spark, "line_dedup", table(spark, [(1, line), (2, f"{line}\n{own}"), (3, line)])) == [(1, line), (2, own)]


def test_contaminated_documents_go(spark, tmp_path):
    rng = random.Random(5)
    item, clean = sentence(rng), sentence(rng)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = table(spark, [(1, f"{clean} {item}"), (2, clean), (3, ""), (3, "")])
    assert stage(spark, "decontamination", docs, str(tmp_path)) == [(2, clean), (3, ""), (3, "")]


@pytest.mark.parametrize("name", ["language_id", "line_dedup", "near_dedup"])
def test_stages_accept_an_empty_table(spark, name):
    assert stage(spark, name, table(spark, [])) == []
