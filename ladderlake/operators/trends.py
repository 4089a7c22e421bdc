"""Where the ladder is heading: trends over all snapshots of a platform."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tier_cutoff_trends(snapshots: DataFrame, horizon_days: float = 7) -> DataFrame:
    """Per platform and tier: the trend of the points needed to appear there, and where it leads.

    A snapshot's cutoff is the lowest league points in the tier.  The trend is
    the least-squares line of cutoffs over time, projected ``horizon_days``
    past the platform's latest snapshot; it is null while all cutoffs share one
    time.  Records are summed up once per snapshot and tier; everything after
    that works on those few rows.
    """
    cutoffs = snapshots.groupBy("platform", "snapshot_id", "tier").agg(
        F.min("leaguePoints").alias("cutoff"), F.max("collected_at").alias("at")
    )
    times = cutoffs.groupBy("platform", "snapshot_id").agg(F.max("at").alias("at"))
    latest = times.groupBy(F.col("platform").alias("p")).agg(F.max("at").alias("latest"))
    timed = times.join(latest, F.col("platform").eqNullSafe(F.col("p"))).select(
        "p",
        F.col("snapshot_id").alias("s"),
        "at",
        # Days before the latest snapshot keep the sums small and exact.
        ((F.unix_micros("at") - F.unix_micros("latest")) / 86_400_000_000).alias("day"),
    )
    same = F.col("platform").eqNullSafe(F.col("p")) & F.col("snapshot_id").eqNullSafe(F.col("s"))
    points = cutoffs.drop("at").where(F.col("cutoff").isNotNull()).join(timed, same)
    moves = F.min("day") < F.max("day")
    slope, level = F.regr_slope("cutoff", "day"), F.regr_intercept("cutoff", "day")
    return points.groupBy("platform", "tier").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.max_by("cutoff", F.struct("at", "snapshot_id")).alias("latest_cutoff"),
        F.when(moves, slope).alias("points_per_day"),
        F.when(moves, level + slope * horizon_days).alias("projected_cutoff"),
    )


# Reference SQL (DuckDB), a week ahead.
TIER_CUTOFF_TRENDS_SQL = """
WITH s AS (SELECT platform, snapshot_id, max(collected_at) AS seen FROM player_snapshots GROUP BY 1, 2),
l AS (SELECT platform, max(seen) AS latest FROM s GROUP BY 1),
c AS (SELECT platform, snapshot_id, tier, min(leaguePoints) AS cutoff FROM player_snapshots GROUP BY 1, 2, 3),
p AS (SELECT c.*, s.seen, (epoch_us(s.seen) - epoch_us(l.latest)) / 86400e6 AS day
      FROM c JOIN s ON c.platform IS NOT DISTINCT FROM s.platform AND c.snapshot_id IS NOT DISTINCT FROM s.snapshot_id
      JOIN l ON c.platform IS NOT DISTINCT FROM l.platform WHERE cutoff IS NOT NULL)
SELECT platform, tier, count(*) AS snapshots, arg_max(cutoff, (seen, snapshot_id)) AS latest_cutoff,
       CASE WHEN min(day) < max(day) THEN regr_slope(cutoff, day) END AS points_per_day,
       CASE WHEN min(day) < max(day) THEN regr_intercept(cutoff, day) + 7 * regr_slope(cutoff, day) END AS projected_cutoff
FROM p GROUP BY 1, 2
"""
