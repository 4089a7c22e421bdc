"""Training-data jobs over tables stored as ``<root>/<table>.parquet``."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.llm import (
    bpe,
    decontamination,
    language_id,
    language_model,
    line_dedup,
    near_duplicates,
    personal_data,
    quality_model,
    quality_rules,
    secret_scan,
)
from ladderlake.llm.storage import read_table

#: Rank file of the tokenizer, in the folder that the environment variable TOKENIZER_DIR names.
RANKS = "byte_bpe_multi_50k.tiktoken"


def _fold(folds: int):
    """Which of ``folds`` equal parts a document belongs to, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document; sources are the owners that tell examples from live credentials."""
    return secret_scan.scan_secrets(read_table(spark, root, "documents"))


def find_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that occur in documents, also with other numbers, names or units."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def grade_documents(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document: 0 for poor text, 1 for toxic, 2 for good."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    ratings = read_table(spark, root, "labels").select("doc_id", grade.alias("grade"))
    return quality_model.grade_documents(read_table(spark, root, "documents"), ratings)


def apply_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Surface counts and verdict of every document; good, harmless labelled documents are the trusted text."""
    trusted = read_table(spark, root, "labels").filter("quality = 1 AND toxic = 0")
    return quality_rules.score_documents(read_table(spark, root, "documents"), trusted)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    held_out = _fold(4) == 2
    found = language_id.identify_languages(read_table(spark, root, "documents").select("doc_id", "text", "lang"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document."""
    return personal_data.find_personal_data(read_table(spark, root, "documents"))


def score_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model learned from six sevenths of them."""
    return language_model.score_documents(read_table(spark, root, "documents"), _fold(7) == 2)


def drop_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without lines that occur, up to one word, in an earlier place."""
    found = line_dedup.drop_repeated_lines(read_table(spark, root, "documents"))
    return found.select("doc_id", F.size("removed").alias("n_removed"), "removed", "text")


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their word pairs."""
    return near_duplicates.find_near_duplicates(read_table(spark, root, "documents"), shingle_words=2)


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text decoded from them."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    coded = bpe.encode_documents(read_table(spark, root, "documents").select("doc_id", "text"), ranks)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
