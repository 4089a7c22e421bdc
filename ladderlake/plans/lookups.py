"""Plan which display names to look up next."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.operators.entries import cap_league_entries
from ladderlake.plans.collect import COLLECT_CTES, keyed_entries, usable_lookups
from ladderlake.sources.responses import live_fetches, parse_account_lookups

#: Milliseconds between two lookups of a region that the rate limit allows.
LOOKUP_INTERVAL_MS = 1300


def plan_account_lookups(
    fetches: DataFrame, lookups: DataFrame, leagues: DataFrame, platforms: DataFrame, interval_ms: int = LOOKUP_INTERVAL_MS
) -> DataFrame:
    """Per region, the players of its platforms' latest runs in the order of their next lookup.

    Players without a name come first, then those whose name was confirmed longest ago.
    Regions are looked up side by side, ``start_ms`` counts from the start of the plan.
    Aborted runs and runs without players don't count as latest.

    Only the lookups of listed players are parsed.  A region lists a few capped ladders,
    so its players can be numbered in one task.
    """
    run = F.min(F.struct("fetched_at", "fetch_id", "platform")).over(Window.partitionBy("run_id"))
    started = live_fetches(fetches).withColumn("run", run)
    listed = keyed_entries(cap_league_entries(started, leagues, keep=("run_id", "run"))).select(
        F.col("run.platform").alias("platform"), F.struct("run.fetched_at", "run_id").alias("run"), "puuid"
    ).distinct()
    latest = listed.groupBy("platform").agg(F.max("run").alias("run"))
    same = listed["platform"].eqNullSafe(latest["platform"]) & (listed["run"] == latest["run"])
    current = listed.join(latest, same, "left_semi")
    regions = F.broadcast(platforms.select("platform", "region"))
    players = current.join(regions, "platform", "left").select("region", "puuid").distinct()

    wanted = lookups.join(players.select("puuid"), "puuid", "left_semi")
    named = usable_lookups(parse_account_lookups(wanted)).groupBy("puuid").agg(F.max("fetched_at").alias("last_named_at"))
    order = Window.partitionBy("region").orderBy(F.asc_nulls_first("last_named_at"), "puuid")
    return players.join(named, "puuid", "left").select(
        "region", F.row_number().over(order).cast("bigint").alias("position"), "puuid", "last_named_at"
    ).withColumn("start_ms", (F.col("position") - 1) * interval_ms)


# Reference SQL (DuckDB).
PLAN_ACCOUNT_LOOKUPS_SQL = f"""
WITH {COLLECT_CTES},
runs AS (SELECT run_id, arg_min(platform, (fetched_at, fetch_id)) AS platform, min(fetched_at) AS start FROM f GROUP BY 1),
listed AS (SELECT DISTINCT run_id, puuid FROM capped WHERE puuid <> '' AND run_id NOT IN (SELECT run_id FROM bad)),
latest AS (SELECT platform, arg_max(run_id, (start, run_id)) AS run_id FROM runs
           WHERE run_id IN (SELECT run_id FROM listed) GROUP BY 1),
players AS (SELECT DISTINCT region, puuid FROM listed JOIN latest USING (run_id) LEFT JOIN platforms USING (platform)),
renewed AS (SELECT puuid, max(fetched_at) AS last_named_at FROM acc WHERE ok AND gameName <> '' AND tagLine <> '' GROUP BY 1),
planned AS (SELECT region, row_number() OVER (PARTITION BY region ORDER BY last_named_at NULLS FIRST, puuid) AS position,
                   puuid, last_named_at FROM players LEFT JOIN renewed USING (puuid))
SELECT *, 1300 * (position - 1) AS start_ms FROM planned
"""
