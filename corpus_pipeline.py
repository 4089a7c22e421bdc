"""From raw documents to a clean, tokenized training corpus.

Each stage takes the documents that its predecessor kept and returns what it
keeps; ``run`` stores every stage's result before the next one starts, so a
failure costs one stage at most.

Null, empty and blank texts teach no language and go in the first stage.  Rows
without an id go with the near duplicates.  Each stage accepts empty tables and
keeps further columns, whatever their names.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.llm import bpe, decontamination, language_id, line_dedup, near_duplicates
from ladderlake.llm.jobs import RANKS
from ladderlake.llm.storage import read_table, rows_with_ids, saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus teaches; texts without a letter go."""
    found = language_id.identify_languages(docs, F.col("lang").isNotNull())
    return found.filter("accepted").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines seen earlier; a document goes when no word of it is left."""
    shorter = line_dedup.drop_repeated_lines(docs)
    return shorter.filter((F.size("removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles; of repeated rows, one stays."""
    kept = saved(near_duplicates.find_near_duplicates(docs).filter("kept").groupBy("doc_id").count(), "kept-documents")
    single = rows_with_ids(docs, kept.filter("count = 1").select("doc_id"), "doc_id")
    repeated = rows_with_ids(docs, kept.filter("count > 1").select("doc_id"), "doc_id")
    return single.union(repeated.dropDuplicates(["doc_id", "text"])).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that are proven to decode to its text."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    coded = bpe.encode_documents(docs.select("doc_id", "lang", "source", "text"), ranks)
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.filter(exact).select("doc_id", "lang", "source", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
