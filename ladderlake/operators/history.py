"""Ladder history across snapshots: daily and monthly rollups, churn, tier moves and careers.

Snapshots of a platform form a sequence ordered by (collected_at,
snapshot_id); a snapshot is identified by its platform and snapshot_id, so a
stray record filed under another platform never joins that platform's
sequence to a foreign one.  Comparisons between consecutive snapshots never
join one snapshot's players against the next one's: each player row is
emitted once for its own snapshot and once, shifted, for the following
snapshot, and one grouping by (snapshot, player) lines the two up.  That is a
single shuffle with map-side combining, and a hot snapshot only makes its own
groups larger.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.functions import TIER_NAMES, local_date, month_start, tier_score, utc_date
from ladderlake.operators.snapshots import summary_measures


def _score_to_tier(score: "F.Column | str") -> F.Column:
    """The tier name of a score from :func:`~ladderlake.functions.tier_score`."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s == 3, F.lit(TIER_NAMES[0])).when(s == 2, F.lit(TIER_NAMES[1])).when(s == 1, F.lit(TIER_NAMES[2]))


def snapshot_sequence(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot with its platform, time, 1-based position and neighbours within the platform.

    No window spans a whole platform: snapshots are ordered within each
    (platform, UTC day), the days of a platform are ordered among themselves
    (a list bounded by the calendar), and each day is linked to its
    neighbouring days and offset by the snapshots of earlier days.  A busy
    platform therefore never sorts all of its snapshots in one task.
    """
    snaps = (
        snapshots.groupBy("platform", "snapshot_id")
        .agg(F.max("collected_at").alias("collected_at"))
        .withColumn("_day", utc_date("collected_at"))
    )
    in_day = Window.partitionBy("platform", "_day").orderBy("collected_at", "snapshot_id")
    ordered = snaps.select(
        "platform", "snapshot_id", "collected_at", "_day",
        F.row_number().over(in_day).alias("_k"),
        F.lag("snapshot_id").over(in_day).alias("_prev_in_day"),
        F.lag("collected_at").over(in_day).alias("_prev_at_in_day"),
        F.lead("snapshot_id").over(in_day).alias("_next_in_day"),
        F.lead("collected_at").over(in_day).alias("_next_at_in_day"),
    )
    days = ordered.groupBy("platform", "_day").agg(
        F.min(F.struct("collected_at", "snapshot_id")).alias("_first"),
        F.max(F.struct("collected_at", "snapshot_id")).alias("_last"),
        F.count(F.lit(1)).alias("_n"),
    )
    by_day = Window.partitionBy("platform").orderBy("_day")
    links = days.select(
        "platform", "_day",
        F.lag("_last").over(by_day).alias("_prev_day_last"),
        F.lead("_first").over(by_day).alias("_next_day_first"),
        F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"),
    )
    return ordered.join(links, ["platform", "_day"]).select(
        "platform", "snapshot_id", "collected_at",
        (F.coalesce("_offset", F.lit(0)) + F.col("_k")).cast("bigint").alias("position"),
        F.coalesce("_prev_in_day", F.col("_prev_day_last.snapshot_id")).alias("prev_snapshot_id"),
        F.coalesce("_prev_at_in_day", F.col("_prev_day_last.collected_at")).alias("prev_collected_at"),
        F.coalesce("_next_in_day", F.col("_next_day_first.snapshot_id")).alias("next_snapshot_id"),
        F.coalesce("_next_at_in_day", F.col("_next_day_first.collected_at")).alias("next_collected_at"),
    )


def _paired_presence(snapshots: DataFrame) -> DataFrame:
    """Per (snapshot, player) of every snapshot that has a predecessor on its platform:
    best tier score now (cur) and in the predecessor (prev), null where absent,
    with the predecessor's id and the snapshot's time.

    Each record is read once and emitted twice: as itself, and as the
    "previous" side of the platform's next snapshot.  The snapshot sequence is
    joined once; every later step works on the grouped rows.
    """
    links = snapshot_sequence(snapshots).select(
        "platform", "snapshot_id", "collected_at", "prev_snapshot_id", "next_snapshot_id", "next_collected_at"
    )
    rows = snapshots.select("platform", "snapshot_id", "puuid", tier_score().alias("_score")).join(
        links, ["platform", "snapshot_id"]
    )
    none = F.lit(None).cast("int")
    both = F.array(
        F.struct(
            F.col("snapshot_id").alias("target"), F.col("collected_at").alias("at"),
            F.col("prev_snapshot_id").alias("before"), F.col("_score").alias("cur"), none.alias("prev"),
        ),
        F.struct(
            F.col("next_snapshot_id").alias("target"), F.col("next_collected_at").alias("at"),
            F.col("snapshot_id").alias("before"), none.alias("cur"), F.col("_score").alias("prev"),
        ),
    )
    return (
        rows.select("platform", "puuid", F.explode(both).alias("x"))
        .where(F.col("x.target").isNotNull() & F.col("x.before").isNotNull())
        .groupBy("platform", F.col("x.target").alias("snapshot_id"), "puuid")
        .agg(
            F.max("x.before").alias("prev_snapshot_id"),
            F.max("x.at").alias("collected_at"),
            F.max("x.cur").alias("cur"),
            F.max("x.prev").alias("prev"),
        )
    )


def ladder_churn(snapshots: DataFrame) -> DataFrame:
    """Per snapshot (after the first of its platform): players entered, departed and stayed."""
    here, before = F.col("cur").isNotNull(), F.col("prev").isNotNull()
    return (
        _paired_presence(snapshots)
        .groupBy("platform", "snapshot_id")
        .agg(
            F.max("prev_snapshot_id").alias("prev_snapshot_id"),
            F.count_if(here).alias("players"),
            F.count_if(here & ~before).alias("entered"),
            F.count_if(~here & before).alias("departed"),
            F.count_if(here & before).alias("stayed"),
        )
        .select("platform", "snapshot_id", "prev_snapshot_id", "players", "entered", "departed", "stayed")
    )


def tier_movements(snapshots: DataFrame) -> DataFrame:
    """Players per (from tier, to tier) between consecutive snapshots; null marks off the ladder."""
    return (
        _paired_presence(snapshots)
        .select(
            "platform", "snapshot_id", "prev_snapshot_id",
            _score_to_tier("prev").alias("from_tier"), _score_to_tier("cur").alias("to_tier"),
        )
        .groupBy("platform", "snapshot_id", "prev_snapshot_id", "from_tier", "to_tier")
        .agg(F.count(F.lit(1)).alias("players"))
    )


def tier_promotion_rates(snapshots: DataFrame) -> DataFrame:
    """Per platform and UTC month (of the later snapshot): how players moved between consecutive snapshots.

    ``promoted`` and ``demoted`` count players present in both snapshots whose
    highest tier rose or fell, ``held`` those whose tier stayed; ``entered``
    and ``left`` count players present in only one of the two.  The shares are
    promoted and demoted players over players present in both.
    """
    both = F.col("cur").isNotNull() & F.col("prev").isNotNull()
    counts = (
        _paired_presence(snapshots)
        .withColumn("month", month_start("collected_at"))
        .groupBy("platform", "month")
        .agg(
            F.count_if(both & (F.col("cur") > F.col("prev"))).alias("promoted"),
            F.count_if(both & (F.col("cur") < F.col("prev"))).alias("demoted"),
            F.count_if(both & (F.col("cur") == F.col("prev"))).alias("held"),
            F.count_if(F.col("prev").isNull()).alias("entered"),
            F.count_if(F.col("cur").isNull()).alias("left"),
        )
    )
    stayed = F.col("promoted") + F.col("demoted") + F.col("held")
    return counts.select(
        "*",
        F.try_divide(F.col("promoted").cast("double"), stayed.cast("double")).alias("promotion_share"),
        F.try_divide(F.col("demoted").cast("double"), stayed.cast("double")).alias("demotion_share"),
    )


def _appearances(snapshots: DataFrame) -> DataFrame:
    """One row per (snapshot, player) with the previous appearance on the same platform.

    The row kept is the one in the highest tier, then with the most points
    (null lowest).  Records are partitioned once by (player, platform), and
    the grouping keys follow the window's order, so the de-duplication and the
    ``lag`` window share one partitioning and one sort.
    """
    games = F.col("wins") + F.col("losses")
    best = F.max(F.struct(tier_score().alias("s"), F.col("leaguePoints"), games.alias("games"))).alias("_best")
    kept = (
        snapshots.repartition("puuid", "platform")
        .groupBy("puuid", "platform", "collected_at", "snapshot_id")
        .agg(best)
        .select(
            "puuid", "platform", "snapshot_id", "collected_at",
            _score_to_tier("_best.s").alias("tier"),
            F.col("_best.leaguePoints").alias("leaguePoints"),
            F.col("_best.games").alias("games"),
        )
    )
    order = Window.partitionBy("puuid", "platform").orderBy("collected_at", "snapshot_id")
    return kept.select(
        "*",
        F.lag("snapshot_id").over(order).alias("prev_snapshot_id"),
        F.lag("tier").over(order).alias("prev_tier"),
        F.lag("leaguePoints").over(order).alias("prev_leaguePoints"),
        F.lag("games").over(order).alias("prev_games"),
    )


def player_lp_history(snapshots: DataFrame) -> DataFrame:
    """Each player's points per snapshot next to their previous appearance on the same platform."""
    return _appearances(snapshots).select(
        "puuid", "platform", "snapshot_id", "collected_at", "tier", "leaguePoints",
        "prev_snapshot_id", "prev_tier", "prev_leaguePoints",
        (F.col("leaguePoints") - F.col("prev_leaguePoints")).alias("lp_change"),
    )


def lp_decay_events(snapshots: DataFrame) -> DataFrame:
    """Consecutive appearances where a player lost points without playing (inactivity decay).

    Points fell from the previous appearance on the platform while wins +
    losses stayed the same; both appearances need points and game counts.
    """
    return (
        _appearances(snapshots)
        .where(
            (F.col("leaguePoints") < F.col("prev_leaguePoints")) & (F.col("games") == F.col("prev_games"))
        )
        .select(
            "puuid", "platform", "snapshot_id", "prev_snapshot_id", "tier", "prev_tier",
            "leaguePoints", "prev_leaguePoints",
            (F.col("prev_leaguePoints") - F.col("leaguePoints")).alias("lp_lost"),
            F.col("games").alias("games_played_total"),
        )
    )


def player_career_summary(snapshots: DataFrame) -> DataFrame:
    """Per player over all snapshots: appearances, first and last seen, best tier and peak, latest tier and name.

    All measures are single-pass aggregates over structs: the largest
    (tier, points) pair gives the best tier and its peak, and the smallest
    (-time, -snapshot, -tier, name) gives the latest snapshot's highest tier with
    its smallest name.
    """
    best = F.max(F.struct(tier_score().alias("s"), F.col("leaguePoints").alias("lp"))).alias("_best")
    latest = F.min(
        F.struct(
            (-F.unix_micros("collected_at")).alias("t"),
            (-F.col("snapshot_id")).alias("id"),
            (-tier_score()).alias("s"),
            F.col("summonerName").alias("name"),
        )
    ).alias("_latest")
    return (
        snapshots.groupBy("puuid")
        .agg(
            F.count_distinct("snapshot_id").alias("snapshots"),
            F.min("collected_at").alias("first_seen"),
            F.max("collected_at").alias("last_seen"),
            best,
            latest,
        )
        .select(
            "puuid", "snapshots", "first_seen", "last_seen",
            _score_to_tier("_best.s").alias("best_tier"),
            F.col("_best.lp").alias("peak_points"),
            _score_to_tier(-F.col("_latest.s")).alias("latest_tier"),
            F.col("_latest.name").alias("latest_summonerName"),
        )
    )


def player_streaks(snapshots: DataFrame) -> DataFrame:
    """Per player and platform: appearances, the longest run of consecutive snapshots on the ladder,
    and the run still going at the platform's latest snapshot (0 if absent there).

    Runs are islands of consecutive snapshot positions: a player's position
    minus their appearance number is constant along a run.
    """
    sequence = snapshot_sequence(snapshots)
    present = snapshots.select("platform", "snapshot_id", "puuid").distinct().join(
        sequence.select("platform", "snapshot_id", "position"), ["platform", "snapshot_id"]
    )
    mine = Window.partitionBy("puuid", "platform").orderBy("position")
    runs = (
        present.withColumn("_island", F.col("position") - F.row_number().over(mine))
        .groupBy("puuid", "platform", "_island")
        .agg(F.count(F.lit(1)).alias("_len"), F.max("position").alias("_end"))
    )
    latest = sequence.groupBy("platform").agg(F.max("position").alias("_latest"))
    return (
        runs.join(latest, "platform")
        .groupBy("puuid", "platform")
        .agg(
            F.sum("_len").cast("bigint").alias("appearances"),
            F.max("_len").cast("bigint").alias("longest_streak"),
            F.coalesce(F.max(F.when(F.col("_end") == F.col("_latest"), F.col("_len"))), F.lit(0)).cast("bigint").alias("current_streak"),
        )
    )


def snapshot_freshness(snapshots: DataFrame, long_gap_hours: float = 24.0) -> DataFrame:
    """Per platform: snapshots taken, first and latest collection, the longest gap between
    consecutive snapshots in hours and how many gaps exceed ``long_gap_hours``."""
    gap = (F.unix_micros("collected_at") - F.unix_micros("prev_collected_at")).cast("double") / 3.6e9
    return (
        snapshot_sequence(snapshots)
        .withColumn("_gap", gap)
        .groupBy("platform")
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.min("collected_at").alias("first_collected_at"),
            F.max("collected_at").alias("latest_collected_at"),
            F.max("_gap").alias("max_gap_hours"),
            F.count_if(F.col("_gap") > long_gap_hours).alias("long_gaps"),
        )
    )


def daily_tier_summary(snapshots: DataFrame, platforms: DataFrame) -> DataFrame:
    """Per platform and local calendar day: the tier summary of that day's latest snapshot.

    Records are aggregated per (snapshot, tier) first; choosing each day's
    latest snapshot then works on those few rows.  The platform list is a
    fixed table, so it is broadcast.
    """
    per_snapshot = snapshots.groupBy("platform", "snapshot_id", "collected_at", "tier").agg(*summary_measures())
    zones = F.broadcast(platforms.select("platform", "time_zone"))
    dated = per_snapshot.join(zones, "platform", "left").withColumn(
        "collected_date", local_date("collected_at", "time_zone")
    )
    day = Window.partitionBy("platform", "collected_date")
    newest = F.max(F.struct("collected_at", "snapshot_id")).over(day)
    return (
        dated.withColumn("_newest", newest)
        .where((F.col("collected_at") == F.col("_newest.collected_at")) & (F.col("snapshot_id") == F.col("_newest.snapshot_id")))
        .select("platform", "collected_date", "snapshot_id", "tier", "averageWinRate", "averageLeaguePoints", "numberOfPlayers")
    )


def distinct_players_by_month(snapshots: DataFrame) -> DataFrame:
    """Per platform and UTC month: distinct players, distinct snapshots and records."""
    return (
        snapshots.withColumn("month", month_start("collected_at"))
        .groupBy("platform", "month")
        .agg(
            F.count_distinct("puuid").alias("players"),
            F.count_distinct("snapshot_id").alias("snapshots"),
            F.count(F.lit(1)).alias("records"),
        )
    )


def approx_distinct_players(snapshots: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per platform and UTC month: a HyperLogLog++ estimate of distinct players and the exact record count.

    The sketch is mergeable, so it needs no shuffle of player ids; with a 1%
    relative standard deviation the estimate stays well inside 5% of the truth.
    """
    return (
        snapshots.withColumn("month", month_start("collected_at"))
        .groupBy("platform", "month")
        .agg(
            F.approx_count_distinct("puuid", relative_sd).alias("players_estimate"),
            F.count(F.lit(1)).alias("records"),
        )
    )


_SEQ_SQL = """
seq AS (
  SELECT platform, snapshot_id,
         lag(snapshot_id) OVER (PARTITION BY platform ORDER BY collected_at, snapshot_id) AS prev_snapshot_id
  FROM (SELECT platform, snapshot_id, max(collected_at) AS collected_at FROM player_snapshots GROUP BY 1, 2))"""

_TIER_SCORE_SQL = "CASE tier WHEN 'CHALLENGER' THEN 3 WHEN 'GRANDMASTER' THEN 2 WHEN 'MASTER' THEN 1 END"

LADDER_CHURN_SQL = f"""
WITH {_SEQ_SQL},
pl AS (SELECT DISTINCT platform, snapshot_id, puuid FROM player_snapshots)
SELECT s.platform, s.snapshot_id, s.prev_snapshot_id,
       (SELECT count(*) FROM pl c WHERE c.snapshot_id = s.snapshot_id AND c.platform = s.platform) AS players,
       (SELECT count(*) FROM pl c WHERE c.snapshot_id = s.snapshot_id AND c.platform = s.platform
          AND c.puuid NOT IN (SELECT p.puuid FROM pl p WHERE p.snapshot_id = s.prev_snapshot_id AND p.platform = s.platform)) AS entered,
       (SELECT count(*) FROM pl p WHERE p.snapshot_id = s.prev_snapshot_id AND p.platform = s.platform
          AND p.puuid NOT IN (SELECT c.puuid FROM pl c WHERE c.snapshot_id = s.snapshot_id AND c.platform = s.platform)) AS departed,
       (SELECT count(*) FROM pl c WHERE c.snapshot_id = s.snapshot_id AND c.platform = s.platform
          AND c.puuid IN (SELECT p.puuid FROM pl p WHERE p.snapshot_id = s.prev_snapshot_id AND p.platform = s.platform)) AS stayed
FROM seq s WHERE s.prev_snapshot_id IS NOT NULL
"""

TIER_MOVEMENTS_SQL = f"""
WITH {_SEQ_SQL},
best AS (SELECT platform, snapshot_id, puuid, max({_TIER_SCORE_SQL}) AS score FROM player_snapshots GROUP BY 1, 2, 3),
pairs AS (SELECT platform, snapshot_id, prev_snapshot_id FROM seq WHERE prev_snapshot_id IS NOT NULL),
moves AS (
  SELECT pr.platform, pr.snapshot_id, pr.prev_snapshot_id, p.score AS from_score, c.score AS to_score
  FROM pairs pr JOIN best c ON c.snapshot_id = pr.snapshot_id AND c.platform = pr.platform
  LEFT JOIN best p ON p.snapshot_id = pr.prev_snapshot_id AND p.platform = pr.platform AND p.puuid = c.puuid
  UNION ALL
  SELECT pr.platform, pr.snapshot_id, pr.prev_snapshot_id, p.score AS from_score, NULL AS to_score
  FROM pairs pr JOIN best p ON p.snapshot_id = pr.prev_snapshot_id AND p.platform = pr.platform
  WHERE NOT EXISTS (SELECT 1 FROM best c WHERE c.snapshot_id = pr.snapshot_id AND c.platform = pr.platform
                      AND c.puuid = p.puuid))
SELECT platform, snapshot_id, prev_snapshot_id,
       CASE from_score WHEN 3 THEN 'CHALLENGER' WHEN 2 THEN 'GRANDMASTER' WHEN 1 THEN 'MASTER' END AS from_tier,
       CASE to_score WHEN 3 THEN 'CHALLENGER' WHEN 2 THEN 'GRANDMASTER' WHEN 1 THEN 'MASTER' END AS to_tier,
       count(*) AS players
FROM moves GROUP BY ALL
"""

PLAYER_LP_HISTORY_SQL = f"""
WITH kept AS (
  SELECT puuid, platform, snapshot_id, collected_at,
         arg_max(tier, ({_TIER_SCORE_SQL}, coalesce(leaguePoints, -9223372036854775807), leaguePoints IS NOT NULL)) AS tier,
         arg_max(leaguePoints, ({_TIER_SCORE_SQL}, coalesce(leaguePoints, -9223372036854775807), leaguePoints IS NOT NULL)) AS leaguePoints
  FROM player_snapshots GROUP BY puuid, platform, snapshot_id, collected_at)
SELECT puuid, platform, snapshot_id, collected_at, tier, leaguePoints,
       lag(snapshot_id) OVER w AS prev_snapshot_id,
       lag(tier) OVER w AS prev_tier,
       lag(leaguePoints) OVER w AS prev_leaguePoints,
       leaguePoints - lag(leaguePoints) OVER w AS lp_change
FROM kept WINDOW w AS (PARTITION BY puuid, platform ORDER BY collected_at, snapshot_id)
"""

LP_DECAY_EVENTS_SQL = f"""
WITH kept AS (
  SELECT puuid, platform, snapshot_id, collected_at,
         arg_max(tier, ({_TIER_SCORE_SQL}, coalesce(leaguePoints, -9223372036854775807), leaguePoints IS NOT NULL)) AS tier,
         arg_max(leaguePoints, ({_TIER_SCORE_SQL}, coalesce(leaguePoints, -9223372036854775807), leaguePoints IS NOT NULL)) AS leaguePoints,
         arg_max(wins + losses, ({_TIER_SCORE_SQL}, coalesce(leaguePoints, -9223372036854775807), leaguePoints IS NOT NULL,
                                 coalesce(wins + losses, -9223372036854775807))) AS games
  FROM player_snapshots GROUP BY puuid, platform, snapshot_id, collected_at),
h AS (
  SELECT *, lag(snapshot_id) OVER w AS prev_snapshot_id, lag(tier) OVER w AS prev_tier,
         lag(leaguePoints) OVER w AS prev_leaguePoints, lag(games) OVER w AS prev_games
  FROM kept WINDOW w AS (PARTITION BY puuid, platform ORDER BY collected_at, snapshot_id))
SELECT puuid, platform, snapshot_id, prev_snapshot_id, tier, prev_tier, leaguePoints, prev_leaguePoints,
       prev_leaguePoints - leaguePoints AS lp_lost, games AS games_played_total
FROM h WHERE leaguePoints < prev_leaguePoints AND games = prev_games
"""

PLAYER_CAREER_SUMMARY_SQL = f"""
WITH r AS (SELECT *, {_TIER_SCORE_SQL} AS score FROM player_snapshots),
agg AS (
  SELECT puuid, count(DISTINCT snapshot_id) AS snapshots, min(collected_at) AS first_seen, max(collected_at) AS last_seen,
         max(score) AS best_score,
         arg_max(collected_at, (collected_at, snapshot_id)) AS latest_at,
         arg_max(snapshot_id, (collected_at, snapshot_id)) AS latest_id
  FROM r GROUP BY puuid)
SELECT a.puuid, a.snapshots, a.first_seen, a.last_seen,
       CASE a.best_score WHEN 3 THEN 'CHALLENGER' WHEN 2 THEN 'GRANDMASTER' WHEN 1 THEN 'MASTER' END AS best_tier,
       (SELECT max(leaguePoints) FROM r WHERE r.puuid = a.puuid AND r.score = a.best_score) AS peak_points,
       (SELECT CASE max(score) WHEN 3 THEN 'CHALLENGER' WHEN 2 THEN 'GRANDMASTER' WHEN 1 THEN 'MASTER' END
          FROM r WHERE r.puuid = a.puuid AND r.snapshot_id = a.latest_id) AS latest_tier,
       (SELECT min(summonerName) FROM r WHERE r.puuid = a.puuid AND r.snapshot_id = a.latest_id
          AND r.score = (SELECT max(score) FROM r r2 WHERE r2.puuid = a.puuid AND r2.snapshot_id = a.latest_id))
          AS latest_summonerName
FROM agg a
"""

_POSITIONS_SQL = """
pos AS (
  SELECT platform, snapshot_id, collected_at,
         row_number() OVER (PARTITION BY platform ORDER BY collected_at, snapshot_id) AS position,
         lag(collected_at) OVER (PARTITION BY platform ORDER BY collected_at, snapshot_id) AS prev_at
  FROM (SELECT platform, snapshot_id, max(collected_at) AS collected_at FROM player_snapshots GROUP BY 1, 2))"""

PLAYER_STREAKS_SQL = f"""
WITH {_POSITIONS_SQL},
present AS (SELECT DISTINCT s.platform, s.snapshot_id, s.puuid, p.position
            FROM player_snapshots s JOIN pos p USING (platform, snapshot_id)),
runs AS (SELECT puuid, platform, position - row_number() OVER (PARTITION BY puuid, platform ORDER BY position) AS island,
                position FROM present),
agg AS (SELECT puuid, platform, island, count(*) AS len, max(position) AS last_pos FROM runs GROUP BY 1, 2, 3),
latest AS (SELECT platform, max(position) AS latest_pos FROM pos GROUP BY 1)
SELECT a.puuid, a.platform, CAST(sum(len) AS BIGINT) AS appearances, max(len) AS longest_streak,
       coalesce(max(CASE WHEN last_pos = latest_pos THEN len END), 0) AS current_streak
FROM agg a JOIN latest l USING (platform) GROUP BY 1, 2
"""

SNAPSHOT_FRESHNESS_SQL = f"""
WITH {_POSITIONS_SQL}
SELECT platform, count(*) AS snapshots, min(collected_at) AS first_collected_at, max(collected_at) AS latest_collected_at,
       max((epoch_us(collected_at) - epoch_us(prev_at)) / 3.6e9) AS max_gap_hours,
       count(*) FILTER (WHERE (epoch_us(collected_at) - epoch_us(prev_at)) / 3.6e9 > 24) AS long_gaps
FROM pos GROUP BY platform
"""

TIER_PROMOTION_RATES_SQL = f"""
WITH {_POSITIONS_SQL},
best AS (SELECT platform, snapshot_id, puuid, max({_TIER_SCORE_SQL}) AS score FROM player_snapshots GROUP BY 1, 2, 3),
pairs AS (SELECT c.platform, c.snapshot_id, p.snapshot_id AS prev_id,
                 CAST(date_trunc('month', timezone('UTC', c.collected_at)) AS DATE) AS month
          FROM pos c JOIN pos p ON p.platform = c.platform AND p.position = c.position - 1),
moves AS (
  SELECT pr.platform, pr.month, b.score AS cur, p.score AS prev
  FROM pairs pr JOIN best b ON b.platform = pr.platform AND b.snapshot_id = pr.snapshot_id
  LEFT JOIN best p ON p.platform = pr.platform AND p.snapshot_id = pr.prev_id AND p.puuid = b.puuid
  UNION ALL
  SELECT pr.platform, pr.month, NULL AS cur, p.score AS prev
  FROM pairs pr JOIN best p ON p.platform = pr.platform AND p.snapshot_id = pr.prev_id
  WHERE NOT EXISTS (SELECT 1 FROM best b WHERE b.platform = pr.platform AND b.snapshot_id = pr.snapshot_id
                      AND b.puuid = p.puuid)),
c AS (
  SELECT platform, month,
         count(*) FILTER (WHERE cur > prev) AS promoted, count(*) FILTER (WHERE cur < prev) AS demoted,
         count(*) FILTER (WHERE cur = prev) AS held, count(*) FILTER (WHERE prev IS NULL) AS entered,
         count(*) FILTER (WHERE cur IS NULL) AS "left"
  FROM moves GROUP BY 1, 2)
SELECT platform, month, promoted, demoted, held, entered, "left",
       promoted / NULLIF(CAST(promoted + demoted + held AS DOUBLE), 0) AS promotion_share,
       demoted / NULLIF(CAST(promoted + demoted + held AS DOUBLE), 0) AS demotion_share
FROM c
"""

DAILY_TIER_SUMMARY_SQL = """
WITH d AS (
  SELECT s.*, CAST(timezone(p.time_zone, s.collected_at) AS DATE) AS collected_date
  FROM player_snapshots s LEFT JOIN platforms p USING (platform)),
pick AS (
  SELECT platform, collected_date, arg_max(snapshot_id, (collected_at, snapshot_id)) AS snapshot_id
  FROM d GROUP BY 1, 2)
SELECT d.platform, d.collected_date, d.snapshot_id, d.tier,
       avg(CAST(wins AS DOUBLE) / NULLIF(wins + losses, 0)) AS averageWinRate,
       avg(CAST(leaguePoints AS DOUBLE)) AS averageLeaguePoints,
       count(*) AS numberOfPlayers
FROM d JOIN pick USING (platform, collected_date, snapshot_id)
GROUP BY 1, 2, 3, 4
"""

DISTINCT_PLAYERS_BY_MONTH_SQL = """
SELECT platform, CAST(date_trunc('month', timezone('UTC', collected_at)) AS DATE) AS month,
       count(DISTINCT puuid) AS players, count(DISTINCT snapshot_id) AS snapshots, count(*) AS records
FROM player_snapshots GROUP BY 1, 2
"""
