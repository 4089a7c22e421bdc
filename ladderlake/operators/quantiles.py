"""League-point percentiles per platform and tier, exact and approximate.

The exact version never sorts raw records: points are integers from a small
domain, so records are first counted per (platform, tier, points) with
map-side combining, and the nearest-rank percentile is read off a running
count over those distinct values.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERCENTILES = (50, 90, 99)


def lp_quantiles(snapshots: DataFrame, percentiles: tuple = PERCENTILES) -> DataFrame:
    """Exact nearest-rank league-point percentiles per platform and tier.

    lp_pQ is the smallest points value v such that at least ceil(Q * n / 100)
    of the group's n non-null values are <= v, computed on integers.
    """
    keys = ["platform", "tier"]
    group = Window.partitionBy(*keys)
    counted = (
        snapshots.where(F.col("leaguePoints").isNotNull())
        .groupBy(*keys, "leaguePoints")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            *keys, "leaguePoints",
            F.sum("_n").over(group.orderBy("leaguePoints").rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
            F.sum("_n").over(group).alias("n"),
        )
    )
    picks = []
    for q in percentiles:
        need = ((F.col("n") * q + 99) - F.pmod(F.col("n") * q + 99, F.lit(100))) / 100
        picks.append(F.min(F.when(F.col("_cum") >= need, F.col("leaguePoints"))).alias(f"lp_p{q}"))
    return counted.groupBy(*keys).agg(F.max("n").cast("bigint").alias("n"), *picks)


def approx_lp_quantiles(snapshots: DataFrame, accuracy: int = 1000, percentiles: tuple = PERCENTILES) -> DataFrame:
    """Approximate league-point percentiles per platform and tier.

    Uses Spark's mergeable quantile sketch; the rank error is at most
    n / ``accuracy`` (0.1% of the group by default), and each result is a
    points value that occurs in the group.
    """
    fractions = F.array(*[F.lit(q / 100.0) for q in percentiles])
    sketch = F.percentile_approx("leaguePoints", fractions, accuracy).alias("_q")
    return (
        snapshots.where(F.col("leaguePoints").isNotNull())
        .groupBy("platform", "tier")
        .agg(F.count(F.lit(1)).alias("n"), sketch)
        .select("platform", "tier", "n", *[F.col("_q")[i].alias(f"lp_p{q}") for i, q in enumerate(percentiles)])
    )


LP_QUANTILES_SQL = """
WITH v AS (
  SELECT platform, tier, leaguePoints,
         row_number() OVER (PARTITION BY platform, tier ORDER BY leaguePoints) AS r,
         count(*) OVER (PARTITION BY platform, tier) AS n
  FROM player_snapshots WHERE leaguePoints IS NOT NULL)
SELECT platform, tier, max(n) AS n,
       min(CASE WHEN r >= (50 * n + 99) // 100 THEN leaguePoints END) AS lp_p50,
       min(CASE WHEN r >= (90 * n + 99) // 100 THEN leaguePoints END) AS lp_p90,
       min(CASE WHEN r >= (99 * n + 99) // 100 THEN leaguePoints END) AS lp_p99
FROM v GROUP BY platform, tier
"""
