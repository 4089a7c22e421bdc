"""Give ladder entries whose own account lookup failed a name from another run's lookup."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.functions import display_name, tier_label
from ladderlake.operators.entries import cap_league_entries
from ladderlake.plans.collect import COLLECT_CTES, keyed_entries, usable_lookups
from ladderlake.sources.responses import live_fetches


def repair_raw_snapshots(fetches: DataFrame, parsed_lookups: DataFrame, leagues: DataFrame) -> DataFrame:
    """Raw player records as collection would give them had its lookups not failed.

    An entry takes the name from its own run's lookup, else from the player's latest
    lookup up to the time of the league fetch, else from the earliest one after it;
    entries of players who were never looked up successfully are dropped.
    ``name_run_id`` is the run whose lookup gave the name.

    Entries and lookups are shuffled together once, by player.  All three choices then
    read along each player's rows in order of time, forwards and backwards.
    """
    entries = keyed_entries(cap_league_entries(live_fetches(fetches), leagues, keep=("run_id", "league", "fetched_at")))
    listed = entries.select(
        "puuid", "run_id", "fetched_at", F.struct("league", "points", "rank", "wins", "losses").alias("entry")
    )
    found = F.struct("lookup_id", "run_id", display_name("gameName", "tagLine").alias("name")).alias("found")
    named = usable_lookups(parsed_lookups).select("puuid", "run_id", "fetched_at", found)
    rows = listed.unionByName(named, allowMissingColumns=True).repartition("puuid")

    so_far = (Window.unboundedPreceding, Window.currentRow)
    player = Window.partitionBy("puuid")
    # Lookups come before entries of the same time, in the order of their numbers.
    forwards = player.orderBy("fetched_at", F.col("found").isNull(), "found.lookup_id").rowsBetween(*so_far)
    backwards = player.orderBy(F.desc("fetched_at"), F.desc("found.lookup_id")).rowsBetween(*so_far)
    own = F.max("found").over(Window.partitionBy("puuid", "run_id"))
    before, after = (F.last("found", ignorenulls=True).over(order) for order in (forwards, backwards))
    used = F.coalesce("own", "before", "after")
    return (
        rows.select("*", own.alias("own"), before.alias("before"), after.alias("after"))
        .where(F.col("entry").isNotNull())
        .withColumn("used", used)
        .where(F.col("used").isNotNull())
        .select(
            "run_id",
            tier_label("entry.league").alias("tier"),
            F.col("used.name").alias("summonerName"),
            "puuid",
            F.col("entry.points").alias("leaguePoints"),
            "entry.rank", "entry.wins", "entry.losses",
            F.col("used.run_id").alias("name_run_id"),
        )
    )


# Reference SQL (DuckDB).
REPAIR_RAW_SNAPSHOTS_SQL = f"""
WITH {COLLECT_CTES},
e AS (SELECT row_number() OVER () AS id, * FROM capped
      WHERE puuid IS NOT NULL AND puuid <> '' AND run_id NOT IN (SELECT run_id FROM bad)),
u AS (SELECT DISTINCT lookup_id, run_id, puuid, fetched_at, gameName || '#' || tagLine AS name FROM acc
      WHERE ok AND gameName <> '' AND tagLine <> ''),
m AS (SELECT e.id, max((u.run_id, u.name)) FILTER (u.run_id = e.run_id) AS own,
             arg_max((u.run_id, u.name), (u.fetched_at, u.lookup_id)) FILTER (u.fetched_at <= e.fetched_at) AS before,
             arg_min((u.run_id, u.name), (u.fetched_at, u.lookup_id)) FILTER (u.fetched_at > e.fetched_at) AS after
      FROM e JOIN u USING (puuid) GROUP BY 1)
SELECT run_id, upper(league) AS tier, coalesce(own, before, after)[2] AS summonerName, puuid, points AS leaguePoints,
       rank, wins, losses, coalesce(own, before, after)[1] AS name_run_id
FROM e JOIN m USING (id)
"""
