"""Erase players whose accounts no longer exist from the ladder history and from stored documents."""

import json
import re
import sys
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ladderlake.frames import evaluate_once
from ladderlake.functions import is_strict_json, json_array_size, non_blank_lines
from ladderlake.sources.documents import decoded_text

_BETWEEN_ELEMENTS = re.compile(r"[ \t\r\n,]*")

# The function below travels to the executors with its code, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def closed_accounts(lookups: DataFrame) -> DataFrame:
    """Players whose latest conclusive lookup (status 200 or 404) found no account."""
    latest = F.max(F.struct("fetched_at", "lookup_id", "status")).alias("latest")
    return (
        lookups.where(F.col("status").isin(200, 404) & F.col("puuid").isNotNull())
        .groupBy("puuid").agg(latest).where("latest.status = 404").select("puuid")
    )


def without_elements(text: str, positions) -> str:
    """The JSON array ``text`` without the elements at ``positions``; the others keep their exact text."""
    # Numbers are only skipped, so they need not be converted.
    decoder = json.JSONDecoder(parse_int=str, parse_float=str)
    gone, kept, at = set(positions), [], text.index("[") + 1
    for number in count():
        at = _BETWEEN_ELEMENTS.match(text, at).end()
        if text[at] == "]":
            return f"[{','.join(kept)}]"
        end = decoder.raw_decode(text, at)[1]
        if number not in gone:
            kept.append(text[at:end])
        at = end


@F.udf(StringType())
def _without_elements(text, positions):
    return None if text is None else without_elements(text, positions)


def erase_from_documents(documents: DataFrame, key: str, closed: DataFrame) -> DataFrame:
    """``documents`` with cleaned ``content``, and ``kept``, ``erased`` and ``quarantined``.

    ``key`` names a document and ``layout`` tells how it is stored.  A document that cannot
    be read for certain (invalid text or JSON, no array, unknown layout) is quarantined: it
    stays as it is, and its counts are null.  Documents without closed accounts keep their
    exact bytes.
    """
    text = decoded_text("content")
    is_array = (F.col("layout") == "array") & is_strict_json(text) & json_array_size(text).isNotNull()
    is_lines = (F.col("layout") == "lines") & text.isNotNull() & F.forall(non_blank_lines(text), is_strict_json)
    records = F.when(is_array, F.from_json(text, "array<string>")).when(is_lines, non_blank_lines(text))
    read = evaluate_once(documents, _puuids=F.transform(records, lambda r: F.get_json_object(r, "$.puuid")))
    found = read.select(key, F.posexplode("_puuids").alias("at", "puuid")).join(closed, "puuid", "left_semi")
    erased = found.groupBy(key).agg(F.collect_set("at").alias("_erased"))

    changed = F.col("_erased").isNotNull()
    lines = F.filter(non_blank_lines(text), lambda line, at: ~F.array_contains("_erased", at))
    rest_of_lines = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    rest_of_array = _without_elements(F.when(changed & (F.col("layout") == "array"), text), F.col("_erased"))
    content = (
        F.when(~changed, F.col("content"))
        .when(F.col("layout") == "array", rest_of_array.cast("binary"))
        .otherwise(rest_of_lines.cast("binary"))
    )
    n_erased = F.when(F.col("_puuids").isNotNull(), F.coalesce(F.size("_erased"), F.lit(0))).cast("bigint")
    return (
        read.join(erased, key, "left")
        .withColumns({
            "content": content,
            "kept": F.when(F.col("_puuids").isNotNull(), F.size("_puuids") - n_erased),
            "erased": n_erased,
            "quarantined": F.col("_puuids").isNull(),
        })
        .drop("_puuids", "_erased")
    )


def erase_closed_accounts(
    spark: SparkSession, lookups: DataFrame, history: DataFrame, versions: DataFrame, manifest: DataFrame, files: DataFrame, target: str
) -> DataFrame:
    """Write cleaned copies of the ladder history and all stored documents, and report what was erased from each.

    ``target`` must not hold an earlier run's tables.  It gets ``player_snapshots``,
    ``object_versions`` and ``snapshot_files``; the documents of the latter two lie in folders
    ``quarantined=false`` and ``quarantined=true``.  Run again on the cleaned tables, nothing is erased.
    """
    closed_accounts(lookups).write.parquet(f"{target}/closed_accounts")
    closed = spark.read.schema("puuid string").parquet(f"{target}/closed_accounts")
    history.join(closed, "puuid", "left_anti").select(history.columns).write.parquet(f"{target}/player_snapshots")
    gone = history.join(closed.withColumn("_closed", F.lit(True)), "puuid", "left")
    n_erased = F.count("_closed")
    reports = [
        gone.groupBy("snapshot_id").agg((F.count("*") - n_erased).alias("kept"), n_erased.alias("erased")).select(
            F.lit("player_snapshots").alias("source"), F.col("snapshot_id").cast("string").alias("object"),
            "kept", "erased", F.lit(False).alias("quarantined"),
        )
    ]
    expected = files.join(manifest.select("path", "layout").distinct(), "path", "left")
    for name, key, stored in (
        ("object_versions", "version_id", versions.withColumn("layout", F.lit("array"))),
        ("snapshot_files", "path", expected),
    ):
        cleaned = erase_from_documents(stored, key, closed)
        if "length" in cleaned.columns:
            cleaned = cleaned.withColumn("length", F.octet_length("content").cast(cleaned.schema["length"].dataType))
        cleaned.write.partitionBy("quarantined").parquet(f"{target}/{name}")
        written = spark.read.schema(cleaned.schema).parquet(f"{target}/{name}")
        reports.append(
            written.select(F.lit(name).alias("source"), F.col(key).cast("string").alias("object"), "kept", "erased", "quarantined")
        )
    return reports[0].union(reports[1]).union(reports[2])
