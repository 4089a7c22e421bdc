"""Maintain per-snapshot tier summaries while snapshot records arrive as a stream.

A streaming aggregation keeps, per (snapshot, tier), the running sums and
counts behind the averages; in update mode every micro-batch emits the
current summary of each group it touched, including groups of snapshots that
arrive after newer ones.  No watermark is set, because no record may be
dropped for arriving late; the state holds one small row per (snapshot, tier).

The emitted rows form a change log; :func:`current_tier_summaries` reads the
latest version of each group, which is the table's current content.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.operators.snapshots import tier_summary
from ladderlake.schemas import PLAYER_SNAPSHOTS, TIER_SUMMARY
from ladderlake.streaming.common import batches, read_stream, run_until_caught_up, write_batch


@dataclass
class SummaryPaths:
    """Where the streaming summary keeps its change log and checkpoint."""

    root: str

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def stream_tier_summary(
    spark: SparkSession, source: str, paths: SummaryPaths, available_now: bool = True, max_files_per_trigger: "int | None" = None
):
    """Start (and with ``available_now`` run to completion) the streaming tier summary over ``source``."""
    records = read_stream(spark, source, PLAYER_SNAPSHOTS, max_files_per_trigger)
    summary = tier_summary(records)
    writer = (
        summary.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, paths.changes, batch_id))
        .option("checkpointLocation", paths.checkpoint)
    )
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        run_until_caught_up(query)
    return query


def current_tier_summaries(spark: SparkSession, paths: SummaryPaths) -> DataFrame:
    """The latest emitted summary of every (snapshot, tier)."""
    changes = batches(spark, paths.changes, TIER_SUMMARY)
    latest = F.max_by(F.struct(*TIER_SUMMARY.fieldNames()), "batch").alias("_row")
    return changes.groupBy("snapshot_id", "tier").agg(latest).select("_row.*")
