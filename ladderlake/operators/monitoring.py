"""Operational reports on collection: landing delays, lookup failures and rate limiting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.functions import floor_div, utc_date, utc_hour


def landing_delays(payloads: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per platform and UTC day of fetching: fetches, late fetches and the largest delay in seconds.

    The delay is landed_at minus fetched_at in whole seconds, rounded down;
    each fetch counts once however often it landed (copies are exact, so a
    hash-based ``distinct`` removes them).
    """
    fetches = payloads.select("fetch_id", "platform", "fetched_at", "landed_at").distinct()
    delay = floor_div(F.unix_micros("landed_at") - F.unix_micros("fetched_at"), 1_000_000)
    return (
        fetches.select("platform", utc_date("fetched_at").alias("day"), delay.alias("_delay"))
        .groupBy("platform", "day")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.count_if(F.col("_delay") > threshold_seconds).alias("late_fetches"),
            F.max("_delay").alias("max_delay_seconds"),
        )
    )


def run_platforms(payloads: DataFrame) -> DataFrame:
    """The platform of each collection run, taken from its league fetches (a run has one platform)."""
    return payloads.select("run_id", "platform").distinct()


def lookup_failure_rates(lookups: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per platform and UTC day: lookups made, failed (status other than 200) and rate-limited (429)."""
    distinct = lookups.select("lookup_id", "run_id", "fetched_at", "status").distinct()
    return (
        distinct.join(run_platforms(payloads), "run_id", "left")
        .select("platform", utc_date("fetched_at").alias("day"), "status")
        .groupBy("platform", "day")
        .agg(
            F.count(F.lit(1)).alias("lookups"),
            F.count_if(F.col("status") != 200).alias("failed"),
            F.count_if(F.col("status") == 429).alias("rate_limited"),
        )
        .withColumn("failure_share", F.col("failed").cast("double") / F.col("lookups").cast("double"))
    )


def rate_limit_report(payloads: DataFrame, lookups: DataFrame) -> DataFrame:
    """Per UTC hour and request kind (league or account): requests made and how many hit the limit."""
    leagues = payloads.select(F.col("fetch_id").alias("request_id"), F.lit("league").alias("source"), "fetched_at", "status")
    accounts = lookups.select(F.col("lookup_id").alias("request_id"), F.lit("account").alias("source"), "fetched_at", "status")
    requests = leagues.unionByName(accounts).distinct()
    return (
        requests.select(utc_hour("fetched_at").alias("hour"), "source", "status")
        .groupBy("hour", "source")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == 429).alias("limited"))
        .withColumn("limited_share", F.col("limited").cast("double") / F.col("requests").cast("double"))
    )


LANDING_DELAYS_SQL = """
SELECT platform, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS fetches,
       count(*) FILTER (WHERE d > 3600) AS late_fetches, max(d) AS max_delay_seconds
FROM (SELECT DISTINCT fetch_id, platform, fetched_at,
             CAST(floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000.0) AS BIGINT) AS d
      FROM ladder_payloads)
GROUP BY 1, 2
"""

LOOKUP_FAILURE_RATES_SQL = """
WITH l AS (SELECT DISTINCT lookup_id, run_id, fetched_at, status FROM account_lookups),
r AS (SELECT DISTINCT run_id, platform FROM ladder_payloads)
SELECT r.platform, CAST(timezone('UTC', l.fetched_at) AS DATE) AS day, count(*) AS lookups,
       count(*) FILTER (WHERE status <> 200) AS failed, count(*) FILTER (WHERE status = 429) AS rate_limited,
       (count(*) FILTER (WHERE status <> 200)) / count(*) AS failure_share
FROM l LEFT JOIN r USING (run_id) GROUP BY 1, 2
"""

RATE_LIMIT_REPORT_SQL = """
WITH q AS (
  SELECT DISTINCT 'league' AS source, fetch_id AS id, fetched_at, status FROM ladder_payloads
  UNION ALL
  SELECT DISTINCT 'account' AS source, lookup_id AS id, fetched_at, status FROM account_lookups)
SELECT date_trunc('hour', fetched_at) AS hour, source, count(*) AS requests,
       count(*) FILTER (WHERE status = 429) AS limited,
       (count(*) FILTER (WHERE status = 429)) / count(*) AS limited_share
FROM q GROUP BY 1, 2
"""
