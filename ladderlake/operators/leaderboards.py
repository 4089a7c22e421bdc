"""Leaderboards: the top entries of each snapshot by league points.

``row_number() <= k`` over a window lets Spark insert a group limit before the
shuffle, so each map task forwards at most k rows per snapshot and a huge
snapshot never has to be sorted whole in one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.functions import win_rate

# Leaderboard order: most points first (missing points last), then name by
# code point, then player id, then tier, so every position is deterministic.
def leaderboard_order() -> list:
    return [
        F.col("leaguePoints").desc_nulls_last(),
        F.col("summonerName").asc(),
        F.col("puuid").asc(),
        F.col("tier").asc(),
    ]


def top_entries(records: DataFrame, partition: str, k: int) -> DataFrame:
    """The first ``k`` records of each ``partition`` value in leaderboard order, numbered from 1."""
    position = F.row_number().over(Window.partitionBy(partition).orderBy(*leaderboard_order()))
    return records.withColumn("position", position).where(F.col("position") <= k)


def top_players(snapshots: DataFrame, k: int = 5) -> DataFrame:
    """Per snapshot: the ``k`` entries with the most league points; repeated rows hold separate places."""
    ranked = top_entries(snapshots, "snapshot_id", k)
    return ranked.select(
        "snapshot_id", "position", "tier", "summonerName", "puuid", "leaguePoints",
        win_rate().alias("winRate"),
    )


def latest_snapshot_per(snapshots: DataFrame, keys: list) -> DataFrame:
    """The newest snapshot (largest collected_at, then snapshot_id) for each value of ``keys``.

    Records are first reduced to one row per snapshot with a hash aggregate
    (map-side combining); the newest is then picked among those few rows.
    """
    per_snapshot = snapshots.groupBy(*keys, "snapshot_id").agg(F.max("collected_at").alias("collected_at"))
    newest = F.max(F.struct("collected_at", "snapshot_id")).alias("_newest")
    return per_snapshot.groupBy(*keys).agg(newest).select(*keys, F.col("_newest.snapshot_id").alias("snapshot_id"))


def current_leaderboards(snapshots: DataFrame, k: int = 5) -> DataFrame:
    """Per platform: the ``k`` entries with the most league points in its most recent snapshot.

    The chosen snapshots are one per platform value; Spark's adaptive
    execution measures that set and broadcasts it for the semi join when it
    is small, as it is for a fixed platform list.
    """
    latest = latest_snapshot_per(snapshots, ["platform"])
    current = snapshots.join(latest, ["platform", "snapshot_id"], "left_semi")
    ranked = top_entries(current, "platform", k)
    return ranked.select(
        "platform", "snapshot_id", "position", "tier", "summonerName", "puuid", "leaguePoints",
        win_rate().alias("winRate"),
    )


TOP_PLAYERS_SQL = """
SELECT snapshot_id, position, tier, summonerName, puuid, leaguePoints, winRate FROM (
  SELECT snapshot_id, CAST(row_number() OVER (PARTITION BY snapshot_id
           ORDER BY leaguePoints DESC NULLS LAST, summonerName, puuid, tier) AS INTEGER) AS position,
         tier, summonerName, puuid, leaguePoints,
         CAST(wins AS DOUBLE) / NULLIF(wins + losses, 0) AS winRate
  FROM player_snapshots) WHERE position <= 5
"""

CURRENT_LEADERBOARDS_SQL = """
WITH latest AS (
  SELECT platform, arg_max(snapshot_id, (collected_at, snapshot_id)) AS snapshot_id
  FROM player_snapshots GROUP BY platform)
SELECT platform, snapshot_id, position, tier, summonerName, puuid, leaguePoints, winRate FROM (
  SELECT p.platform, p.snapshot_id, CAST(row_number() OVER (PARTITION BY p.platform
           ORDER BY leaguePoints DESC NULLS LAST, summonerName, puuid, tier) AS INTEGER) AS position,
         tier, summonerName, puuid, leaguePoints,
         CAST(wins AS DOUBLE) / NULLIF(wins + losses, 0) AS winRate
  FROM player_snapshots p JOIN latest USING (platform, snapshot_id)) WHERE position <= 5
"""
