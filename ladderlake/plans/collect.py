"""Collect each run's raw player records from landed league responses and account lookups.

Order matters and is kept: the master cap is applied to the whole response
first, then entries without a player id are dropped, and only then are names
attached; a dropped entry's cap slot is not refilled.  Attaching names is a
many-to-one equi-join on (run_id, puuid); lookups are de-duplicated on exactly
those keys, so Spark shuffles each side once and joins without re-partitioning.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ladderlake.functions import display_name, tier_label
from ladderlake.operators.entries import FETCHES_CTES, cap_league_entries
from ladderlake.operators.snapshots import summary_measures, tier_shares
from ladderlake.schemas import RAW_RECORD
from ladderlake.sinks.documents import read_documents, write_documents, write_if_nonempty
from ladderlake.sources.responses import ACCOUNT_LOOKUPS_CTE, live_fetches, successful_fetches

RAW_COLUMNS = ("run_id", "tier", "summonerName", "puuid", "leaguePoints", "rank", "wins", "losses")

RAW_SNAPSHOT = StructType([StructField("run_id", LongType(), True), *RAW_RECORD.fields])


def keyed_entries(capped: DataFrame) -> DataFrame:
    """Capped entries that carry a player id; white space counts as an id."""
    return capped.where(F.col("puuid").isNotNull() & (F.col("puuid") != ""))


def usable_lookups(parsed_lookups: DataFrame) -> DataFrame:
    """Successful lookups with a name and a tag, both non-empty."""
    return parsed_lookups.where(
        F.col("body_ok")
        & F.col("gameName").isNotNull() & (F.col("gameName") != "")
        & F.col("tagLine").isNotNull() & (F.col("tagLine") != "")
    )


def named_lookups(parsed_lookups: DataFrame) -> DataFrame:
    """Per run and player: the name and tag of a usable lookup."""
    return (
        usable_lookups(parsed_lookups)
        .select("run_id", "puuid", "gameName", "tagLine")
        .repartition("run_id", "puuid")
        .distinct()
    )


def collect_raw_snapshots(fetches: DataFrame, parsed_lookups: DataFrame, leagues: DataFrame) -> DataFrame:
    """Raw player records per run: capped, keyed and named ladder entries, repeats included.

    ``fetches`` comes from :func:`~ladderlake.sources.responses.fetches_by_run`.
    Runs holding a status-200 body that is not valid JSON yield nothing;
    failed league fetches are skipped.
    """
    capped = cap_league_entries(live_fetches(fetches), leagues)
    records = keyed_entries(capped).join(named_lookups(parsed_lookups), ["run_id", "puuid"])
    return records.select(
        "run_id",
        tier_label("league").alias("tier"),
        display_name("gameName", "tagLine").alias("summonerName"),
        "puuid",
        F.col("points").alias("leaguePoints"),
        "rank", "wins", "losses",
    )


def write_raw_snapshots(
    spark: SparkSession, records: DataFrame, path: str, layout: str = "lines", max_records: int = 100_000
) -> bool:
    """Write one raw snapshot document per run under ``path``; return whether anything was written.

    Nothing is written when there are no records, and only runs that have
    records are replaced, so a run that collected nothing keeps its earlier
    document.  Nulls are written as JSON null and non-ASCII text unescaped.
    The records are checkpointed to the session's checkpoint folder first, so
    the emptiness check and the write share one computation and a lost
    executor never forces collection to start over.
    """
    return write_if_nonempty(
        records.select(*RAW_COLUMNS).checkpoint(),
        lambda r: write_documents(r, path, "run_id", layout=layout, max_records=max_records, replace="touched"),
    )


def read_raw_snapshots(spark: SparkSession, path: str, layout: str = "lines") -> DataFrame:
    """The raw records of every run document under ``path``."""
    return read_documents(spark, path, RAW_SNAPSHOT, layout=layout).select(*RAW_COLUMNS)


def run_tier_summary(records: DataFrame) -> DataFrame:
    """Per run and tier of collected records: mean win rate, mean points and player count."""
    return records.groupBy("run_id", "tier").agg(*summary_measures())


def run_tier_distribution(records: DataFrame) -> DataFrame:
    """Per run and tier of collected records: count, run total and percentage share."""
    return tier_shares(records, "run_id")


def collection_counts(fetches: DataFrame, records: DataFrame, leagues: DataFrame) -> DataFrame:
    """Per run and league: entries listed, entries left by the cap, and records collected."""
    caps = F.broadcast(leagues.select("league", "entry_cap"))
    listed = F.coalesce(F.size("entries"), F.lit(0)).cast("bigint")
    fetched = (
        successful_fetches(live_fetches(fetches))
        .join(caps, "league", "left")
        .select(
            "run_id", "league", listed.alias("listed"),
            F.when(F.col("entry_cap").isNull(), listed).otherwise(F.least(listed, F.col("entry_cap").cast("bigint"))).alias("capped"),
        )
        .groupBy("run_id", "league")
        .agg(F.sum("listed").alias("listed"), F.sum("capped").alias("capped"))
    )
    collected = records.groupBy("run_id", "tier").agg(F.count(F.lit(1)).alias("collected"))
    return (
        fetched.join(collected, (fetched["run_id"] == collected["run_id"]) & (tier_label(fetched["league"]) == collected["tier"]), "left")
        .select(
            fetched["run_id"], "league",
            F.col("listed").cast("bigint").alias("listed"),
            F.col("capped").cast("bigint").alias("capped"),
            F.coalesce("collected", F.lit(0)).cast("bigint").alias("collected"),
        )
    )


def failed_lookups(fetches: DataFrame, parsed_lookups: DataFrame, leagues: DataFrame) -> DataFrame:
    """Per run: failed league fetches and capped, keyed players whose lookup is missing or failed."""
    live = live_fetches(fetches)
    leagues_failed = live.where(F.col("status") != 200).select(
        "run_id", F.lit("league").alias("kind"), F.col("league").alias("failed_key"), "status"
    )
    wanted = keyed_entries(cap_league_entries(live, leagues)).select("run_id", "puuid").distinct()
    looked_up = parsed_lookups.select("run_id", "puuid", "status").distinct()
    accounts_failed = (
        wanted.join(looked_up, ["run_id", "puuid"], "left")
        .where(F.col("status").isNull() | (F.col("status") != 200))
        .select("run_id", F.lit("account").alias("kind"), F.col("puuid").alias("failed_key"), "status")
    )
    return leagues_failed.unionByName(accounts_failed)


# Reference SQL (DuckDB): the collected records (raw) of every run that is not aborted.
COLLECT_CTES = f"""
{FETCHES_CTES},
{ACCOUNT_LOOKUPS_CTE},
bad AS (SELECT DISTINCT run_id FROM f WHERE status = 200 AND NOT body_valid),
named AS (SELECT DISTINCT run_id, puuid, gameName, tagLine FROM acc
          WHERE ok AND gameName IS NOT NULL AND gameName <> '' AND tagLine IS NOT NULL AND tagLine <> ''),
raw AS (SELECT c.run_id, upper(c.league) AS tier, n.gameName || '#' || n.tagLine AS summonerName, c.puuid,
               c.points AS leaguePoints, c.rank, c.wins, c.losses
        FROM capped c JOIN named n ON n.run_id = c.run_id AND n.puuid = c.puuid
        WHERE c.puuid IS NOT NULL AND c.puuid <> '' AND c.run_id NOT IN (SELECT run_id FROM bad))"""

COLLECT_RAW_SNAPSHOTS_SQL = f"""
WITH {COLLECT_CTES}
SELECT * FROM raw
"""

RUN_TIER_SUMMARY_SQL = f"""
WITH {COLLECT_CTES}
SELECT run_id, tier, avg(CAST(wins AS DOUBLE) / NULLIF(wins + losses, 0)) AS averageWinRate,
       avg(CAST(leaguePoints AS DOUBLE)) AS averageLeaguePoints, count(*) AS numberOfPlayers
FROM raw GROUP BY 1, 2
"""

RUN_TIER_DISTRIBUTION_SQL = f"""
WITH {COLLECT_CTES}
SELECT run_id, tier, numberOfPlayers, CAST(sum(numberOfPlayers) OVER (PARTITION BY run_id) AS BIGINT) AS totalPlayers,
       CAST(numberOfPlayers AS DOUBLE) / sum(numberOfPlayers) OVER (PARTITION BY run_id) * 100 AS percentage
FROM (SELECT run_id, tier, count(*) AS numberOfPlayers FROM raw GROUP BY 1, 2)
"""

COLLECTION_COUNTS_SQL = f"""
WITH {COLLECT_CTES},
got AS (SELECT run_id, tier, count(*) AS collected FROM raw GROUP BY 1, 2)
SELECT p.run_id, p.league, CAST(sum(len(p.entries)) AS BIGINT) AS listed,
       CAST(sum(CASE WHEN l.entry_cap IS NULL THEN len(p.entries) ELSE least(len(p.entries), l.entry_cap) END) AS BIGINT) AS capped,
       CAST(coalesce(max(g.collected), 0) AS BIGINT) AS collected
FROM p LEFT JOIN leagues l ON l.league = p.league
LEFT JOIN got g ON g.run_id = p.run_id AND g.tier = upper(p.league)
WHERE p.status = 200 AND p.body_valid AND p.run_id NOT IN (SELECT run_id FROM bad)
GROUP BY p.run_id, p.league
"""

FAILED_LOOKUPS_SQL = f"""
WITH {COLLECT_CTES},
want AS (SELECT DISTINCT run_id, puuid FROM capped WHERE puuid IS NOT NULL AND puuid <> ''
         AND run_id NOT IN (SELECT run_id FROM bad)),
lk AS (SELECT DISTINCT run_id, puuid, status FROM acc)
SELECT run_id, 'league' AS kind, league AS failed_key, status FROM f
WHERE status <> 200 AND run_id NOT IN (SELECT run_id FROM bad)
UNION ALL
SELECT w.run_id, 'account' AS kind, w.puuid AS failed_key, lk.status
FROM want w LEFT JOIN lk ON lk.run_id = w.run_id AND lk.puuid = w.puuid
WHERE lk.status IS NULL OR lk.status <> 200
"""
