"""Carry out collection runs on lasting tables, as successive daily runs would have.

Each run acts on its platform alone: it replaces the platform's snapshot, keeps it
when it collects nothing, or is aborted and changes nothing.  All runs of a call are
worked out together: what a run leaves behind is what the latest run before it that
collected anything left, or what stood there from earlier calls.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ladderlake.functions import win_rate
from ladderlake.operators.snapshots import summary_measures, tier_shares
from ladderlake.plans.collect import COLLECT_CTES, RAW_COLUMNS, RAW_SNAPSHOT, collect_raw_snapshots
from ladderlake.sinks.releases import Releases
from ladderlake.sources.responses import fetches_by_run, parse_account_lookups

RUNS = StructType([
    StructField("run_id", LongType()), StructField("platform", StringType()), StructField("started_at", TimestampType()),
    StructField("outcome", StringType()), StructField("snapshot_run_id", LongType()), StructField("players", LongType()),
])

#: Raw records of each platform's current snapshot.
SNAPSHOTS = StructType([StructField("platform", StringType()), *RAW_SNAPSHOT.fields])


def run_starts(fetches: DataFrame) -> DataFrame:
    """Per run the platform and time of its earliest fetch, and whether it is aborted."""
    first = F.min(F.struct("fetched_at", "fetch_id", "platform"))
    return (
        fetches.groupBy("run_id")
        .agg(first.alias("first"), F.max("run_aborted").alias("aborted"))
        .select("run_id", "first.platform", F.col("first.fetched_at").alias("started_at"), "aborted")
    )


def run_outcomes(runs: DataFrame, earlier: DataFrame) -> DataFrame:
    """What each run did and which snapshot its platform has afterwards.

    ``runs`` has ``run_id, platform, started_at, aborted`` and ``collected``, a row
    count; ``earlier`` the outcomes of runs before them.  ``players`` counts the rows of
    the snapshot, 0 if there is none.
    """
    last = F.max_by(F.struct("snapshot_run_id", "players"), F.struct("started_at", "run_id"))
    state = earlier.groupBy(F.col("platform").alias("_platform")).agg(last.alias("state"))
    before = Window.partitionBy("platform").orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, 0)
    own = F.when(F.col("collected") > 0, F.struct(F.col("run_id").alias("snapshot_run_id"), F.col("collected").alias("players")))
    snapshot = F.coalesce(F.last("own", ignorenulls=True).over(before), "state")
    outcome = (
        F.when(F.col("aborted"), "aborted")
        .when(F.col("collected") > 0, "new")
        .when(F.col("snapshot.snapshot_run_id").isNotNull(), "kept")
        .otherwise("missing")
    )
    return (
        runs.join(state, F.col("platform") == F.col("_platform"), "left")
        .withColumn("own", own)
        .withColumn("snapshot", snapshot)
        .select(
            "run_id", "platform", "started_at", outcome.alias("outcome"),
            "snapshot.snapshot_run_id", F.coalesce("snapshot.players", F.lit(0)).cast("bigint").alias("players"),
        )
    )


def replay_ladder_runs(
    spark: SparkSession, payloads: DataFrame, lookups: DataFrame, leagues: DataFrame, path: str
) -> DataFrame:
    """Carry out all runs of ``payloads`` that the tables at ``path`` have not seen; return their outcomes.

    Runs must come in order: a later call brings runs that started later.  Fetches of a
    run that arrive after it was carried out are left aside.  The current snapshots
    (``snapshots``, with player ids), the published ``players``, ``tier_summary`` and
    ``tier_distribution`` and the log of ``runs`` change in one step, so a failed call
    can simply be repeated.  Each row of the result is one run of ``payloads``.
    """
    tables = Releases(spark, path)
    past = tables.read_log("runs", RUNS)
    unseen = payloads.join(past.select("run_id"), "run_id", "left_anti").select(payloads.columns)
    fetches = fetches_by_run(unseen).checkpoint()
    records = collect_raw_snapshots(fetches, parse_account_lookups(lookups), leagues).checkpoint()
    sizes = records.groupBy("run_id").agg(F.count("*").alias("collected"))
    runs = run_starts(fetches).join(sizes, "run_id", "left").fillna(0, ["collected"])
    outcomes = run_outcomes(runs, past).checkpoint()
    if not outcomes.isEmpty():
        # Of several new snapshots of a platform only the last one is left standing.
        newest = outcomes.where("outcome = 'new'").groupBy("platform").agg(F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id"))
        current = records.join(newest, "run_id").select("platform", *RAW_COLUMNS)
        published = {
            "snapshots": current,
            "players": lambda stored: stored["snapshots"].drop("puuid").withColumn("winRate", win_rate()),
            "tier_summary": lambda stored: stored["players"].groupBy("platform", "run_id", "tier").agg(*summary_measures()),
            "tier_distribution": lambda stored: tier_shares(stored["players"], "platform"),
        }
        tables.publish(published, F.col("platform"), newest.select("platform"), {"runs": outcomes})
    return tables.read_log("runs", RUNS).join(payloads.select("run_id").distinct(), "run_id", "left_semi").select(*RUNS.fieldNames())


def current_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """The raw records of each platform's current snapshot at ``path``."""
    return Releases(spark, path).read("snapshots", SNAPSHOTS)


# Reference SQL (DuckDB): the outcomes of all runs, carried out from the start.
REPLAY_LADDER_RUNS_SQL = f"""
WITH all_payloads AS (SELECT * FROM ladder_payloads UNION ALL SELECT * FROM outage_payloads),
{COLLECT_CTES.replace("ladder_payloads", "all_payloads")},
s AS (SELECT run_id, arg_min(platform, (fetched_at, fetch_id)) AS platform, min(fetched_at) AS started_at,
             bool_or(status = 200 AND NOT body_valid) AS aborted FROM f GROUP BY 1),
n AS (SELECT run_id, count(*) AS n FROM raw GROUP BY 1),
w AS (SELECT s.*, n.n, last_value(CASE WHEN n.n > 0 THEN (run_id, n.n) END IGNORE NULLS) OVER
             (PARTITION BY platform ORDER BY started_at, run_id ROWS UNBOUNDED PRECEDING) AS snap
      FROM s LEFT JOIN n USING (run_id))
SELECT run_id, platform, started_at,
       CASE WHEN aborted THEN 'aborted' WHEN n > 0 THEN 'new' WHEN snap IS NOT NULL THEN 'kept' ELSE 'missing' END AS outcome,
       snap[1] AS snapshot_run_id, coalesce(snap[2], 0) AS players
FROM w
"""
