"""League entries: flattening responses, applying entry caps and profiling gaps.

Everything that works within one response (sorting entries by points,
cutting at the cap, counting missing fields) uses Spark's array functions on
the parsed ``entries`` column, so it runs row by row with no shuffle.  One
response is bounded by the size of one league's ladder.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.functions import points_or_zero
from ladderlake.sources.responses import successful_fetches


def union_leagues(*frames: DataFrame) -> DataFrame:
    """Concatenate league frames by column name, keeping every row (no de-duplication)."""
    first, *rest = frames
    for frame in rest:
        first = first.unionByName(frame)
    return first


def flatten_league_entries(parsed: DataFrame) -> DataFrame:
    """One row per entry of each successful response, with its 0-based position.

    Fields are taken by name with no defaults; a player listed twice gives two rows.
    """
    return (
        successful_fetches(parsed)
        .select("fetch_id", "run_id", "platform", "league", "fetched_at", F.posexplode("entries").alias("pos", "e"))
        .select(
            "fetch_id", "run_id", "platform", "league", "fetched_at", "pos",
            F.col("e.puuid").alias("puuid"),
            F.col("e.leaguePoints").alias("leaguePoints"),
            F.col("e.rank").alias("rank"),
            F.col("e.wins").alias("wins"),
            F.col("e.losses").alias("losses"),
        )
    )


def _by_points(entries: F.Column) -> F.Column:
    """Entries sorted by points (missing as 0) descending, ties by smaller position.

    Each element is (key, pos, points, entry); sorting the structs ascending
    on (-points, pos) gives the cap order.
    """
    keyed = F.transform(
        entries,
        lambda e, i: F.struct(
            (-points_or_zero(e["leaguePoints"])).alias("k"),
            i.alias("pos"),
            points_or_zero(e["leaguePoints"]).alias("points"),
            e.alias("e"),
        ),
    )
    return F.array_sort(keyed)


def with_entry_caps(fetches: DataFrame, leagues: DataFrame) -> DataFrame:
    """Attach each fetch's league cap; the league list is a fixed three-row table, so it is broadcast."""
    caps = F.broadcast(leagues.select("league", "entry_cap"))
    return fetches.join(caps, "league", "left")


def cap_league_entries(
    parsed: DataFrame, leagues: DataFrame, keep: "tuple[str, ...]" = ("fetch_id", "run_id", "league")
) -> DataFrame:
    """Apply each league's entry cap within every successful response.

    Entries are ranked by points (missing as 0) descending, ties by smaller
    position; a capped league keeps its first ``entry_cap`` entries and an
    uncapped league keeps all.  Entries without a player id keep their slot.
    ``keep`` names the response's columns that its entries carry on.
    """
    fetches = with_entry_caps(successful_fetches(parsed), leagues)
    ordered = _by_points(F.col("entries"))
    kept = F.when(F.col("entry_cap").isNull(), ordered).otherwise(F.slice(ordered, 1, F.col("entry_cap")))
    return (
        fetches.select(*keep, F.posexplode(kept).alias("_i", "x"))
        .select(
            *keep,
            F.col("x.pos").alias("pos"),
            (F.col("_i") + 1).alias("cap_rank"),
            F.col("x.e.puuid").alias("puuid"),
            F.col("x.points").alias("points"),
            F.col("x.e.rank").alias("rank"),
            F.col("x.e.wins").alias("wins"),
            F.col("x.e.losses").alias("losses"),
        )
    )


def entry_field_gaps(parsed: DataFrame) -> DataFrame:
    """Per successful response: entries listed and how many lack an id, points, wins, losses or rank."""

    def count(pred) -> F.Column:
        return F.size(F.filter(F.col("entries"), pred)).cast("bigint")

    return successful_fetches(parsed).select(
        "fetch_id", "run_id", "league",
        F.size("entries").cast("bigint").alias("entries"),
        count(lambda e: F.coalesce(e["puuid"] == "", F.lit(True))).alias("no_puuid"),
        count(lambda e: e["leaguePoints"].isNull()).alias("no_points"),
        count(lambda e: e["wins"].isNull()).alias("no_wins"),
        count(lambda e: e["losses"].isNull()).alias("no_losses"),
        count(lambda e: e["rank"].isNull()).alias("no_rank"),
        count(lambda e: F.coalesce((e["wins"] == 0) & (e["losses"] == 0), F.lit(False))).alias("zero_games"),
    )


def master_cap_cutoff(parsed: DataFrame, leagues: DataFrame, league: str = "master") -> DataFrame:
    """Per response of a capped league: where the cap cut the ladder.

    ``cutoff_points`` is the lowest kept points; ``tied_kept`` and ``tied_cut``
    count entries with exactly those points on either side of the cut.
    """
    fetches = with_entry_caps(successful_fetches(parsed), leagues).where(
        (F.col("league") == league) & (F.size("entries") > 0)
    )
    points = F.transform("entries", lambda e: points_or_zero(e["leaguePoints"]))
    return (
        fetches.select(
            "fetch_id", "run_id",
            F.size("entries").cast("bigint").alias("listed"),
            F.reverse(F.array_sort(points)).alias("_desc"),
            "entry_cap",
        )
        .withColumn("kept", F.when(F.col("entry_cap").isNull(), F.col("listed")).otherwise(F.least("listed", F.col("entry_cap").cast("bigint"))))
        .withColumn("cutoff_points", F.element_at("_desc", F.col("kept").cast("int")))
        .withColumn(
            "tied_kept",
            F.size(F.filter(F.slice("_desc", 1, F.col("kept").cast("int")), lambda p: p == F.col("cutoff_points"))).cast("bigint"),
        )
        .withColumn(
            "tied_cut",
            F.size(F.filter("_desc", lambda p: p == F.col("cutoff_points"))).cast("bigint") - F.col("tied_kept"),
        )
        .select("fetch_id", "run_id", "listed", "kept", "cutoff_points", "tied_kept", "tied_cut")
    )


def cross_league_duplicates(flat: DataFrame, leagues: DataFrame) -> DataFrame:
    """Players listed more than once in one run's responses, with the leagues involved in ladder order."""
    order = F.broadcast(leagues.select("league", "tier_order"))
    return (
        flat.where(F.col("puuid").isNotNull() & (F.col("puuid") != ""))
        .join(order, "league", "left")
        .groupBy("run_id", "puuid")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.array_sort(F.collect_set(F.struct("tier_order", "league"))).alias("_leagues"),
        )
        .where(F.col("entries") > 1)
        .select("run_id", "puuid", "entries", F.transform("_leagues", lambda x: x["league"]).alias("leagues"))
    )


# Reference SQL (DuckDB).  FETCHES_CTES defines distinct fetches (f), their
# parsed entries (p) and flattened entries (flat) for the queries below.
ENTRY_TYPE_SQL = '{"entries":[{"puuid":"VARCHAR","leaguePoints":"BIGINT","rank":"VARCHAR","wins":"BIGINT","losses":"BIGINT"}]}'

FETCHES_CTES = f"""
f AS (SELECT DISTINCT fetch_id, run_id, platform, league, fetched_at, landed_at, status,
             coalesce(json_valid(body), false) AS body_valid, body FROM ladder_payloads),
p AS (SELECT * EXCLUDE (body),
             CASE WHEN status = 200 AND body_valid
                  THEN coalesce(from_json(body, '{ENTRY_TYPE_SQL}').entries,
                                CAST([] AS STRUCT(puuid VARCHAR, leaguePoints BIGINT, rank VARCHAR, wins BIGINT, losses BIGINT)[]))
             END AS entries FROM f),
flat AS (SELECT fetch_id, run_id, platform, league, fetched_at, CAST(i AS INTEGER) AS pos,
                entries[i + 1].puuid AS puuid, entries[i + 1].leaguePoints AS leaguePoints, entries[i + 1].rank AS rank,
                entries[i + 1].wins AS wins, entries[i + 1].losses AS losses
         FROM (SELECT *, unnest(range(len(entries))) AS i FROM p WHERE status = 200 AND body_valid)),
ranked AS (SELECT flat.*, coalesce(leaguePoints, 0) AS points,
                  CAST(row_number() OVER (PARTITION BY fetch_id ORDER BY coalesce(leaguePoints, 0) DESC, pos) AS INTEGER) AS cap_rank
           FROM flat),
capped AS (SELECT r.* FROM ranked r LEFT JOIN leagues l ON l.league = r.league
           WHERE l.entry_cap IS NULL OR r.cap_rank <= l.entry_cap)"""

READ_LEAGUE_PAYLOADS_SQL = f"""
WITH {FETCHES_CTES}
SELECT fetch_id, run_id, platform, league, fetched_at, landed_at, status, body_valid, entries FROM p
"""

FLATTEN_LEAGUE_ENTRIES_SQL = f"""
WITH {FETCHES_CTES}
SELECT * FROM flat
"""

CAP_LEAGUE_ENTRIES_SQL = f"""
WITH {FETCHES_CTES}
SELECT fetch_id, run_id, league, pos, cap_rank, puuid, points, rank, wins, losses FROM capped
"""

ENTRY_FIELD_GAPS_SQL = f"""
WITH {FETCHES_CTES}
SELECT fetch_id, run_id, league, CAST(len(entries) AS BIGINT) AS entries,
       CAST(len(list_filter(entries, lambda e: e.puuid IS NULL OR e.puuid = '')) AS BIGINT) AS no_puuid,
       CAST(len(list_filter(entries, lambda e: e.leaguePoints IS NULL)) AS BIGINT) AS no_points,
       CAST(len(list_filter(entries, lambda e: e.wins IS NULL)) AS BIGINT) AS no_wins,
       CAST(len(list_filter(entries, lambda e: e.losses IS NULL)) AS BIGINT) AS no_losses,
       CAST(len(list_filter(entries, lambda e: e.rank IS NULL)) AS BIGINT) AS no_rank,
       CAST(len(list_filter(entries, lambda e: coalesce(e.wins = 0 AND e.losses = 0, false))) AS BIGINT) AS zero_games
FROM p WHERE status = 200 AND body_valid
"""

MASTER_CAP_CUTOFF_SQL = f"""
WITH {FETCHES_CTES},
m AS (SELECT fetch_id, run_id, points, cap_rank, count(*) OVER (PARTITION BY fetch_id) AS listed
      FROM ranked WHERE league = 'master'),
c AS (SELECT fetch_id, run_id, max(listed) AS listed, least(max(listed), 100) AS kept,
             min(points) FILTER (WHERE cap_rank <= 100) AS cutoff FROM m GROUP BY 1, 2)
SELECT c.fetch_id, c.run_id, c.listed, c.kept, c.cutoff AS cutoff_points,
       (SELECT count(*) FROM m WHERE m.fetch_id = c.fetch_id AND m.cap_rank <= 100 AND m.points = c.cutoff) AS tied_kept,
       (SELECT count(*) FROM m WHERE m.fetch_id = c.fetch_id AND m.cap_rank > 100 AND m.points = c.cutoff) AS tied_cut
FROM c
"""

CROSS_LEAGUE_DUPLICATES_SQL = f"""
WITH {FETCHES_CTES}
SELECT run_id, puuid, count(*) AS entries,
       list_transform(list_sort(list_distinct(list({{'o': l.tier_order, 'l': flat.league}}))), lambda x: x.l) AS leagues
FROM flat LEFT JOIN leagues l ON l.league = flat.league
WHERE puuid IS NOT NULL AND puuid <> ''
GROUP BY run_id, puuid HAVING count(*) > 1
"""
