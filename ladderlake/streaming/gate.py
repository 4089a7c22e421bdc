"""Judge snapshot documents as they land, against a fixed manifest.

Each landed object is judged next to its bytes as it arrives (the checks need
nothing but the document), then joined to the manifest, which is static.
Verdicts are appended per micro-batch; a document that lands again later
replaces its earlier verdict.

Passing documents are handed to publishing by a second stream chained on the
verdict output: it keeps the paths already handed in its checkpointed state
and appends each new passing path once through Spark's exactly-once file
sink, so every micro-batch costs only its new verdicts.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from ladderlake.operators.quality import CHECKS, document_features, verdict_columns
from ladderlake.schemas import GATE_VERDICT, SNAPSHOT_FILES
from ladderlake.streaming.common import batches, read_stream, run_until_caught_up, write_batch

READY = StructType().add("path", StringType()).add("layout", StringType()).add("records", LongType())


@dataclass
class GatePaths:
    """Where the streaming gate keeps verdicts, the hand-off list and its checkpoint."""

    root: str

    @property
    def verdicts(self) -> str:
        return f"{self.root}/verdicts"

    @property
    def ready(self) -> str:
        return f"{self.root}/ready"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def handoff_checkpoint(self) -> str:
        return f"{self.root}/_handoff_checkpoint"


def stream_snapshot_gate(
    spark: SparkSession,
    source: str,
    manifest: DataFrame,
    paths: GatePaths,
    available_now: bool = True,
    max_files_per_trigger: "int | None" = None,
    min_bytes: int = 10,
):
    """Start (and with ``available_now`` run to completion) the streaming gate over landed objects.

    Landed objects not in the manifest are dropped by the inner join.
    """
    landed = read_stream(spark, source, SNAPSHOT_FILES, max_files_per_trigger)
    judged = (
        document_features(landed)
        .join(manifest.select("path", "layout"), "path")
        .select("path", "layout", *verdict_columns(min_bytes))
    )
    writer = (
        judged.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, paths.verdicts, batch_id))
        .option("checkpointLocation", paths.checkpoint)
    )
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        run_until_caught_up(query)
        hand_off_passing(spark, paths, available_now=True)
    return query


def hand_off_passing(spark: SparkSession, paths: GatePaths, available_now: bool = True):
    """Start the stream that hands each passing document to publishing exactly once."""
    # A glob over the batch folders matches nothing, instead of failing, until
    # the gate has written its first micro-batch.
    verdicts = spark.readStream.schema(GATE_VERDICT).parquet(f"{paths.verdicts}/batch=*")
    passing = verdicts.where(F.col("failed_check").isNull()).select("path", "layout", "records").dropDuplicates(["path"])
    writer = (
        passing.writeStream.format("parquet")
        .option("path", paths.ready)
        .option("checkpointLocation", paths.handoff_checkpoint)
    )
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        run_until_caught_up(query)
    return query


def current_verdicts(spark: SparkSession, manifest: DataFrame, paths: GatePaths) -> DataFrame:
    """One verdict per manifest path: the latest judged landing, or ``exists`` while nothing has landed."""
    judged = batches(spark, paths.verdicts, GATE_VERDICT)
    latest = judged.groupBy("path").agg(F.max_by(F.struct("length", "records", "failed_check"), "batch").alias("_v"))
    return manifest.select("path", "layout").join(latest, "path", "left").select(
        "path", "layout", "_v.length", "_v.records",
        F.when(F.col("_v").isNull(), F.lit(CHECKS[0])).otherwise(F.col("_v.failed_check")).alias("failed_check"),
    )


def handed_to_publishing(spark: SparkSession, paths: GatePaths) -> DataFrame:
    """Passing documents handed over so far (one row each)."""
    try:
        return spark.read.schema(READY).parquet(paths.ready)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], READY)
        raise
