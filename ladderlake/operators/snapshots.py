"""Per-snapshot statistics over raw player records.

Input is a DataFrame shaped like ``player_snapshots``: one row per collected
ladder entry, repeats included.  Every aggregate here is algebraic, so Spark
combines partial results on the map side before the shuffle and a hot snapshot
or tier costs no more than a cold one.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.functions import percentage, win_rate

_SUMMARY_MEASURES = ("averageWinRate", "averageLeaguePoints", "numberOfPlayers")


def summary_measures() -> list:
    """Mean win rate (unweighted, over defined rates), mean points and row count."""
    return [
        F.avg(win_rate()).alias("averageWinRate"),
        F.avg(F.col("leaguePoints").cast("double")).alias("averageLeaguePoints"),
        F.count(F.lit(1)).alias("numberOfPlayers"),
    ]


def player_win_rates(snapshots: DataFrame) -> DataFrame:
    """Processed players: each record's analytic columns plus its win rate, without the player id."""
    return snapshots.select(
        "snapshot_id", "tier", "summonerName", "leaguePoints", "rank", "wins", "losses",
        win_rate().alias("winRate"),
    )


def tier_summary(snapshots: DataFrame, keys: tuple = ("snapshot_id", "tier")) -> DataFrame:
    """Per snapshot and tier: mean win rate, mean league points and player count.

    The mean win rate averages each player's own rate (not total wins over
    total games); a player listed twice counts twice.
    """
    return snapshots.groupBy(*keys).agg(*summary_measures())


def rank_summary(snapshots: DataFrame) -> DataFrame:
    """The tier summary grouped by the opaque rank label instead of the tier."""
    return tier_summary(snapshots, keys=("snapshot_id", "rank"))


def tier_shares(records: DataFrame, group: str) -> DataFrame:
    """Per ``group`` value and tier: the count, the group's total and the tier's share in percent.

    The total is a window over the already aggregated (group, tier) rows, so
    the records are scanned once and only tiny rows move a second time.
    """
    counts = records.groupBy(group, "tier").agg(F.count(F.lit(1)).alias("numberOfPlayers"))
    total = F.sum("numberOfPlayers").over(Window.partitionBy(group))
    return counts.select(
        group, "tier", "numberOfPlayers",
        total.cast("bigint").alias("totalPlayers"),
    ).withColumn("percentage", percentage("numberOfPlayers", "totalPlayers"))


def total_players(players: DataFrame) -> DataFrame:
    """One row: the number of player records, repeats included."""
    return players.agg(F.count(F.lit(1)).alias("totalPlayers"))


def tier_counts(players: DataFrame, keys: tuple = ("tier",)) -> DataFrame:
    """Player records per tier (or per ``keys``), repeats included."""
    return players.groupBy(*keys).agg(F.count(F.lit(1)).alias("numberOfPlayers"))


def tier_distribution(snapshots: DataFrame) -> DataFrame:
    """Per snapshot: each tier's player count, the snapshot total and the tier's share in percent."""
    return tier_shares(snapshots, "snapshot_id")


def tier_cutoffs(snapshots: DataFrame) -> DataFrame:
    """Per snapshot and tier: player count and the lowest and highest league points."""
    return snapshots.groupBy("snapshot_id", "tier").agg(
        F.count(F.lit(1)).alias("players"),
        F.count("leaguePoints").alias("players_with_points"),
        F.min("leaguePoints").alias("min_points"),
        F.max("leaguePoints").alias("max_points"),
    )


def win_rate_histogram(snapshots: DataFrame, buckets: int = 20) -> DataFrame:
    """Records per tier and win-rate bucket of width 1/buckets, over all snapshots.

    The bucket index is computed exactly on integers; a perfect record falls in
    the top bucket.
    """
    games = F.col("wins") + F.col("losses")
    scaled = F.col("wins") * F.lit(buckets)
    index = F.least(((scaled - F.pmod(scaled, games)) / games).cast("bigint"), F.lit(buckets - 1))
    return (
        snapshots.where(F.col("wins").isNotNull() & F.col("losses").isNotNull() & (games > 0))
        .select("tier", (index.cast("double") / F.lit(float(buckets))).alias("bucket_low"))
        .groupBy("tier", "bucket_low")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def lp_rank_within_tier(snapshots: DataFrame) -> DataFrame:
    """Rank each record by league points within its snapshot and tier (ties share a rank).

    Instead of sorting every record of a (snapshot, tier) group in one task,
    the ranks are derived from per-points counts: records are pre-aggregated to
    (snapshot, tier, points) with map-side combining, a window over those few
    distinct values yields the rank of each points value, and the result is
    joined back to the records on all three keys.
    """
    keys = ["snapshot_id", "tier", "leaguePoints"]
    group = Window.partitionBy("snapshot_id", "tier")
    values = (
        snapshots.where(F.col("leaguePoints").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            *keys,
            (
                F.sum("_n").over(group.orderBy(F.col("leaguePoints").desc()).rowsBetween(Window.unboundedPreceding, -1))
            ).alias("_above"),
            F.sum("_n").over(group).alias("tier_size"),
        )
        .select(
            *keys,
            (F.coalesce(F.col("_above"), F.lit(0)) + 1).cast("int").alias("tier_rank"),
            F.col("tier_size").cast("bigint").alias("tier_size"),
        )
        .withColumn(
            "percent_rank",
            F.when(F.col("tier_size") == 1, F.lit(0.0)).otherwise(
                (F.col("tier_rank") - 1).cast("double") / (F.col("tier_size") - 1).cast("double")
            ),
        )
    )
    return (
        snapshots.select("snapshot_id", "tier", "puuid", "leaguePoints")
        .join(values, keys, "left")
        .select("snapshot_id", "tier", "puuid", "leaguePoints", "tier_rank", "tier_size", "percent_rank")
    )


def duplicate_player_entries(snapshots: DataFrame) -> DataFrame:
    """Players listed more than once in one snapshot, with their tiers and whether the rows are identical.

    Repeats are rare, so the work is split in two: rows are counted per
    (snapshot, player) on those two narrow columns with map-side combining;
    only the rows of repeated keys are then gathered to list their tiers and
    compare them.  Rows are identical when the smallest and largest whole row
    agree (nulls equal).
    """
    keys = ["snapshot_id", "puuid"]
    repeated = snapshots.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    whole_row = F.struct(*[F.col(c) for c in snapshots.columns])
    details = (
        snapshots.join(repeated.select(*keys), keys, "left_semi")
        .groupBy(*keys)
        .agg(
            F.array_sort(F.collect_set("tier")).alias("tiers"),
            F.min(whole_row).eqNullSafe(F.max(whole_row)).alias("identical"),
        )
    )
    return repeated.join(details, keys).select("snapshot_id", "puuid", "rows", "tiers", "identical")


# Reference SQL (DuckDB, tables registered as views) for the operators above.
WIN_RATE_SQL = "CAST(wins AS DOUBLE) / NULLIF(wins + losses, 0)"

TIER_SUMMARY_SQL = f"""
SELECT snapshot_id, tier,
       avg({WIN_RATE_SQL}) AS averageWinRate,
       avg(CAST(leaguePoints AS DOUBLE)) AS averageLeaguePoints,
       count(*) AS numberOfPlayers
FROM player_snapshots GROUP BY snapshot_id, tier
"""

RANK_SUMMARY_SQL = f"""
SELECT snapshot_id, rank,
       avg({WIN_RATE_SQL}) AS averageWinRate,
       avg(CAST(leaguePoints AS DOUBLE)) AS averageLeaguePoints,
       count(*) AS numberOfPlayers
FROM player_snapshots GROUP BY snapshot_id, rank
"""

PLAYER_WIN_RATES_SQL = f"""
SELECT snapshot_id, tier, summonerName, leaguePoints, rank, wins, losses, {WIN_RATE_SQL} AS winRate
FROM player_snapshots
"""

TIER_DISTRIBUTION_SQL = """
SELECT snapshot_id, tier, numberOfPlayers,
       CAST(sum(numberOfPlayers) OVER (PARTITION BY snapshot_id) AS BIGINT) AS totalPlayers,
       CAST(numberOfPlayers AS DOUBLE) / sum(numberOfPlayers) OVER (PARTITION BY snapshot_id) * 100 AS percentage
FROM (SELECT snapshot_id, tier, count(*) AS numberOfPlayers FROM player_snapshots GROUP BY 1, 2)
"""

TIER_CUTOFFS_SQL = """
SELECT snapshot_id, tier, count(*) AS players, count(leaguePoints) AS players_with_points,
       min(leaguePoints) AS min_points, max(leaguePoints) AS max_points
FROM player_snapshots GROUP BY snapshot_id, tier
"""

WIN_RATE_HISTOGRAM_SQL = """
SELECT tier, least((20 * wins) // (wins + losses), 19) / 20.0 AS bucket_low, count(*) AS records
FROM player_snapshots
WHERE wins IS NOT NULL AND losses IS NOT NULL AND wins + losses > 0
GROUP BY 1, 2
"""

LP_RANK_WITHIN_TIER_SQL = """
SELECT snapshot_id, tier, puuid, leaguePoints,
       CASE WHEN leaguePoints IS NOT NULL THEN
            CAST(rank() OVER (PARTITION BY snapshot_id, tier ORDER BY leaguePoints DESC NULLS LAST) AS INTEGER) END AS tier_rank,
       CASE WHEN leaguePoints IS NOT NULL THEN
            count(leaguePoints) OVER (PARTITION BY snapshot_id, tier) END AS tier_size,
       CASE WHEN leaguePoints IS NULL THEN NULL
            WHEN count(leaguePoints) OVER (PARTITION BY snapshot_id, tier) = 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY snapshot_id, tier ORDER BY leaguePoints DESC NULLS LAST) - 1)
                 / (count(leaguePoints) OVER (PARTITION BY snapshot_id, tier) - 1) END AS percent_rank
FROM player_snapshots
"""

DUPLICATE_PLAYER_ENTRIES_SQL = """
SELECT snapshot_id, puuid, CAST(sum(n) AS BIGINT) AS rows,
       list_sort(list_distinct(list(tier))) AS tiers,
       count(*) = 1 AS identical
FROM (SELECT snapshot_id, puuid, platform, collected_at, tier, summonerName, leaguePoints, rank, wins, losses,
             count(*) AS n
      FROM player_snapshots GROUP BY ALL)
GROUP BY snapshot_id, puuid HAVING sum(n) > 1
"""
