"""Player accounts: the current name per player, name history, and names on old ladders.

Successful lookups are the only source of names.  The current account of a
player is its latest successful lookup by (fetched_at, lookup_id); choosing it
is a ``max`` over structs, which is associative, commutative and idempotent,
so merging lookups in any batches, in any order, or twice gives one answer.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ladderlake.functions import display_name, month_start
from ladderlake.operators.monitoring import run_platforms
from ladderlake.schemas import ACCOUNTS, NAME_HISTORY
from ladderlake.sinks.tables import write_parquet
from ladderlake.sources.responses import ACCOUNT_LOOKUPS_CTE

#: Player tables are stored in this many parts by the hash of the player id; fixed for the life of a table.
BUCKETS = 32


def _latest(candidates: DataFrame) -> DataFrame:
    newest = F.max(F.struct("fetched_at", "lookup_id", "gameName", "tagLine")).alias("_n")
    return candidates.groupBy("puuid").agg(newest).select(
        "puuid", "_n.gameName", "_n.tagLine", "_n.lookup_id", "_n.fetched_at"
    )


def latest_accounts(parsed_lookups: DataFrame) -> DataFrame:
    """One row per player with a successful lookup: name and tag of the latest one.

    Copies of a lookup need no de-duplication: a copy cannot change a maximum.
    """
    return _latest(
        parsed_lookups.where(F.col("body_ok")).select("puuid", "fetched_at", "lookup_id", "gameName", "tagLine")
    )


def merge_accounts(accounts: "DataFrame | None", parsed_lookups: DataFrame) -> DataFrame:
    """The accounts table after applying a batch of parsed lookups.

    New players are inserted; a row changes only for a newer successful
    lookup.  Re-applying a batch leaves the table as it is.
    """
    batch = parsed_lookups.where(F.col("body_ok")).select("puuid", "fetched_at", "lookup_id", "gameName", "tagLine")
    if accounts is None:
        return _latest(batch)
    return _latest(accounts.select("puuid", "fetched_at", "lookup_id", "gameName", "tagLine").unionByName(batch))


def _bucket() -> Column:
    return F.pmod(F.xxhash64("puuid"), F.lit(BUCKETS)).cast("int")


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The player table at ``path`` with its ``bucket`` column, empty when there is none yet."""
    bucketed = StructType([*schema.fields, StructField("bucket", IntegerType())])
    try:
        return spark.read.schema(bucketed).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], bucketed)


def _touched(table: DataFrame, parsed_lookups: DataFrame) -> DataFrame:
    """The rows of ``table`` in buckets where the lookups name a player."""
    buckets = parsed_lookups.where(F.col("body_ok")).select(_bucket().alias("bucket")).distinct()
    return table.join(F.broadcast(buckets), "bucket", "left_semi").drop("bucket")


def _replace_buckets(spark: SparkSession, rows: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Replace the buckets that ``rows`` cover, whole, and return the table.

    Spark writes the new files aside and moves them into place when all are
    complete, so a failed write leaves the table as it was.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.withColumn("bucket", _bucket()).repartition(tasks, "bucket")
    write_parquet(placed, path, partition_by=["bucket"], replace="touched")
    return _stored(spark, path, schema).select(*schema.fieldNames())


def upsert_accounts_table(spark: SparkSession, parsed_lookups: DataFrame, path: str) -> DataFrame:
    """Merge a batch of lookups into the Parquet accounts table at ``path`` and return the new table.

    The table is kept in buckets of players; only buckets that the batch
    touches are read and written.
    """
    current = _touched(_stored(spark, path, ACCOUNTS), parsed_lookups)
    return _replace_buckets(spark, merge_accounts(current, parsed_lookups), path, ACCOUNTS)


def _name_versions(parsed_lookups: DataFrame) -> DataFrame:
    """Per player and version number: the version's first lookup and its lookup count.

    A version is a maximal run of consecutive successful lookups with equal
    name and tag (nulls equal, exact comparison).  Lookups are partitioned
    once by player; de-duplication, the version windows and the per-version
    grouping all reuse that partitioning.
    """
    ok = (
        parsed_lookups.where(F.col("body_ok"))
        .select("puuid", "lookup_id", "run_id", "fetched_at", "gameName", "tagLine")
        .repartition("puuid")
        .distinct()
    )
    order = Window.partitionBy("puuid").orderBy("fetched_at", "lookup_id")
    same = F.lag("gameName").over(order).eqNullSafe(F.col("gameName")) & F.lag("tagLine").over(order).eqNullSafe(
        F.col("tagLine")
    )
    starts = ok.withColumn("_start", F.when(F.lag("lookup_id").over(order).isNull() | ~same, 1).otherwise(0))
    versions = starts.withColumn("_version", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return versions.groupBy("puuid", "_version").agg(
        F.min(F.struct("fetched_at", "lookup_id", "run_id", "gameName", "tagLine")).alias("_first"),
        F.count(F.lit(1)).alias("lookups"),
    )


def account_name_history(parsed_lookups: DataFrame) -> DataFrame:
    """Each player's display names as validity intervals (a type-2 history).

    A version is a maximal run of consecutive successful lookups with equal
    name and tag (nulls equal, exact comparison); a name that returns after
    another opens a new version.
    """
    by_version = Window.partitionBy("puuid").orderBy("_version")
    return _name_versions(parsed_lookups).select(
        "puuid",
        F.col("_first.gameName").alias("gameName"),
        F.col("_first.tagLine").alias("tagLine"),
        F.col("_first.fetched_at").alias("valid_from"),
        F.lead(F.col("_first.fetched_at")).over(by_version).alias("valid_to"),
        F.lead("_version").over(by_version).isNull().alias("is_current"),
        "lookups",
    )


def name_change_frequency(parsed_lookups: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per platform and UTC month: players who changed their display name and how many changes.

    A change is the start of any version after a player's first; it belongs
    to the month it was first seen and to the platform of the run whose lookup
    saw it.
    """
    changes = (
        _name_versions(parsed_lookups)
        .where(F.col("_version") > 1)
        .select("puuid", F.col("_first.run_id").alias("run_id"), month_start(F.col("_first.fetched_at")).alias("month"))
    )
    return (
        changes.join(run_platforms(payloads), "run_id", "left")
        .groupBy("platform", "month")
        .agg(F.count_distinct("puuid").alias("players_renamed"), F.count(F.lit(1)).alias("name_changes"))
    )


def update_name_history(history: DataFrame, parsed_lookups: DataFrame, batch: DataFrame) -> DataFrame:
    """The name history after a batch of lookups lands.

    Only players that appear in ``batch`` are rebuilt, from all their landed
    lookups (``parsed_lookups`` includes the batch); every other player's
    versions are kept as they are.  Rebuilding a touched player closes its
    current version and opens a new one when the name changed, and also places
    lookups that land late at their true position in time.
    """
    touched = batch.where(F.col("body_ok")).select("puuid").distinct()
    rebuilt = account_name_history(parsed_lookups.join(touched, "puuid", "left_semi"))
    kept = history.join(touched, "puuid", "left_anti")
    return kept.unionByName(rebuilt)


def update_name_history_table(
    spark: SparkSession, parsed_lookups: DataFrame, batch: DataFrame, path: str
) -> DataFrame:
    """Apply :func:`update_name_history` to the Parquet history table at ``path`` and return the new table.

    As in the accounts table, only buckets that the batch touches are replaced.
    """
    current = _touched(_stored(spark, path, NAME_HISTORY), batch)
    return _replace_buckets(spark, update_name_history(current, parsed_lookups, batch), path, NAME_HISTORY)


def shared_display_names(snapshots: DataFrame) -> DataFrame:
    """Display names that stand for several players, whom tables without player ids cannot tell apart.

    ``shared_snapshots`` counts the snapshots in which at least two players had
    the name; it is 0 for a name that passed from one player to another.
    Records without a name do not count.  Only records of shared names reach
    the comparison within snapshots.
    """
    rows = snapshots.where(F.col("summonerName").isNotNull()).select("summonerName", "puuid", "platform", "snapshot_id")
    shared = (
        rows.groupBy("summonerName")
        .agg(F.count_distinct("puuid").alias("players"), F.count(F.lit(1)).alias("records"))
        .where("players > 1")
    )
    together = (
        rows.join(shared.select("summonerName"), "summonerName", "left_semi")
        .groupBy("summonerName", "platform", "snapshot_id")
        .agg(F.count_distinct("puuid").alias("_players"))
        .where("_players > 1")
        .groupBy("summonerName")
        .agg(F.count(F.lit(1)).alias("shared_snapshots"))
    )
    return shared.join(together, "summonerName", "left").fillna(0, ["shared_snapshots"])


def current_names_for_snapshots(snapshots: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every snapshot record with its player's current display name and whether it changed.

    ``accounts`` holds one row per player, so the left join never multiplies
    records; Spark chooses the join strategy from the measured sizes.
    """
    name = F.when(
        (F.col("gameName") != "") & (F.col("tagLine") != ""), display_name("gameName", "tagLine")
    )
    current = accounts.select("puuid", name.alias("current_name"))
    return (
        snapshots.select("snapshot_id", "tier", "puuid", "summonerName")
        .join(current, "puuid", "left")
        .select(
            "snapshot_id", "tier", "puuid", "summonerName", "current_name",
            F.when(F.col("current_name").isNotNull(), F.col("current_name") != F.col("summonerName")).alias("renamed"),
        )
    )


# Reference SQL (DuckDB).
UPSERT_ACCOUNTS_SQL = f"""
WITH {ACCOUNT_LOOKUPS_CTE}
SELECT puuid, gameName, tagLine, lookup_id, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY fetched_at DESC, lookup_id DESC) AS rn
  FROM acc WHERE ok) WHERE rn = 1
"""

ACCOUNT_NAME_HISTORY_SQL = f"""
WITH {ACCOUNT_LOOKUPS_CTE},
s AS (SELECT *, CASE WHEN lag(lookup_id) OVER w IS NULL
                       OR NOT (lag(gameName) OVER w IS NOT DISTINCT FROM gameName
                               AND lag(tagLine) OVER w IS NOT DISTINCT FROM tagLine) THEN 1 ELSE 0 END AS st
      FROM acc WHERE ok WINDOW w AS (PARTITION BY puuid ORDER BY fetched_at, lookup_id)),
v AS (SELECT *, sum(st) OVER (PARTITION BY puuid ORDER BY fetched_at, lookup_id ROWS UNBOUNDED PRECEDING) AS ver FROM s),
g AS (SELECT puuid, ver, max(gameName) AS gameName, max(tagLine) AS tagLine, min(fetched_at) AS valid_from,
             count(*) AS lookups FROM v GROUP BY 1, 2)
SELECT puuid, gameName, tagLine, valid_from,
       lead(valid_from) OVER (PARTITION BY puuid ORDER BY ver) AS valid_to,
       lead(ver) OVER (PARTITION BY puuid ORDER BY ver) IS NULL AS is_current, lookups
FROM g
"""

NAME_CHANGE_FREQUENCY_SQL = f"""
WITH {ACCOUNT_LOOKUPS_CTE},
s AS (SELECT *, CASE WHEN lag(lookup_id) OVER w IS NULL
                       OR NOT (lag(gameName) OVER w IS NOT DISTINCT FROM gameName
                               AND lag(tagLine) OVER w IS NOT DISTINCT FROM tagLine) THEN 1 ELSE 0 END AS st
      FROM acc WHERE ok WINDOW w AS (PARTITION BY puuid ORDER BY fetched_at, lookup_id)),
v AS (SELECT *, sum(st) OVER (PARTITION BY puuid ORDER BY fetched_at, lookup_id ROWS UNBOUNDED PRECEDING) AS ver FROM s),
g AS (SELECT puuid, ver, arg_min(run_id, (fetched_at, lookup_id)) AS run_id, min(fetched_at) AS first_at
      FROM v GROUP BY 1, 2),
r AS (SELECT DISTINCT run_id, platform FROM ladder_payloads)
SELECT r.platform, CAST(date_trunc('month', timezone('UTC', g.first_at)) AS DATE) AS month,
       count(DISTINCT g.puuid) AS players_renamed, count(*) AS name_changes
FROM g LEFT JOIN r USING (run_id) WHERE g.ver > 1 GROUP BY 1, 2
"""

CURRENT_NAMES_FOR_SNAPSHOTS_SQL = f"""
WITH cur AS ({UPSERT_ACCOUNTS_SQL}),
n AS (SELECT puuid, CASE WHEN gameName <> '' AND tagLine <> '' THEN gameName || '#' || tagLine END AS current_name FROM cur)
SELECT s.snapshot_id, s.tier, s.puuid, s.summonerName, n.current_name,
       CASE WHEN n.current_name IS NOT NULL THEN n.current_name <> s.summonerName END AS renamed
FROM player_snapshots s LEFT JOIN n USING (puuid)
"""

SHARED_DISPLAY_NAMES_SQL = """
WITH n AS (SELECT summonerName, count(DISTINCT puuid) AS players, count(*) AS records FROM player_snapshots
           WHERE summonerName IS NOT NULL GROUP BY 1 HAVING count(DISTINCT puuid) > 1),
t AS (SELECT summonerName, platform, snapshot_id FROM player_snapshots GROUP BY 1, 2, 3 HAVING count(DISTINCT puuid) > 1)
SELECT n.*, (SELECT count(*) FROM t WHERE t.summonerName = n.summonerName) AS shared_snapshots FROM n
"""
