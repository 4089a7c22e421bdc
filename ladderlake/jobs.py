"""Entry points that run one job over the tables stored under a data root.

Each function takes a SparkSession and the root folder holding the landed
tables (``<root>/<table>.parquet``) and returns the job's result as a
DataFrame.  Jobs that must write (documents, published tables, streams) keep
their output at ``target`` and go on from what earlier runs left there; without
a target they use a fresh folder under the session's checkpoint directory.
They return what is stored, read back.
"""

from pyspark.sql import DataFrame, SparkSession

from ladderlake.operators import accounts, entries, history, leaderboards, monitoring, quality, quantiles, snapshots, trends
from ladderlake.plans import collect, daily, erasure, lookups, publish, repair, replay, versions
from ladderlake.schemas import PLAYER_SNAPSHOTS
from ladderlake.session import checkpoint_root, fresh_dir
from ladderlake.sinks import documents as document_sink
from ladderlake.sources import documents, responses
from ladderlake.streaming import gate as gate_stream
from ladderlake.streaming import ingest as ingest_stream
from ladderlake.streaming import tier_summary as summary_stream
from ladderlake.tables import read_table, stream_source


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "player_snapshots")


def tier_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot and tier: mean win rate, mean league points and player count."""
    return snapshots.tier_summary(_snapshots(spark, root))


def tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: each tier's player count, the snapshot total and the tier's share."""
    return snapshots.tier_distribution(_snapshots(spark, root))


def rank_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot and rank label: mean win rate, mean league points and player count."""
    return snapshots.rank_summary(_snapshots(spark, root))


def player_win_rates(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot record's analytic columns with its win rate."""
    return snapshots.player_win_rates(_snapshots(spark, root))


def tier_cutoffs(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot and tier: lowest and highest league points."""
    return snapshots.tier_cutoffs(_snapshots(spark, root))


def win_rate_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Records per tier and win-rate bucket (0.05 wide) over all snapshots."""
    return snapshots.win_rate_histogram(_snapshots(spark, root))


def lp_rank_within_tier(spark: SparkSession, root: str) -> DataFrame:
    """Every record's league-point rank within its snapshot and tier."""
    return snapshots.lp_rank_within_tier(_snapshots(spark, root))


def duplicate_player_entries(spark: SparkSession, root: str) -> DataFrame:
    """Players listed more than once in one snapshot."""
    return snapshots.duplicate_player_entries(_snapshots(spark, root))


def top_players(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: the five entries with the most league points."""
    return leaderboards.top_players(_snapshots(spark, root))


def current_leaderboards(spark: SparkSession, root: str) -> DataFrame:
    """Per platform: the five leading entries of its most recent snapshot."""
    return leaderboards.current_leaderboards(_snapshots(spark, root))


def tier_cutoff_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per platform and tier: trend of the points needed to appear there, projected a week ahead."""
    return trends.tier_cutoff_trends(_snapshots(spark, root))


def shared_display_names(spark: SparkSession, root: str) -> DataFrame:
    """Display names that several players have had, and in how many snapshots at once."""
    return accounts.shared_display_names(_snapshots(spark, root))


def lp_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact league-point percentiles per platform and tier."""
    return quantiles.lp_quantiles(_snapshots(spark, root))


def approx_lp_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate league-point percentiles per platform and tier."""
    return quantiles.approx_lp_quantiles(_snapshots(spark, root))


def daily_tier_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per platform and local day: the tier summary of the day's latest snapshot."""
    return history.daily_tier_summary(_snapshots(spark, root), read_table(spark, root, "platforms"))


def distinct_players_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per platform and month: distinct players, snapshots and records."""
    return history.distinct_players_by_month(_snapshots(spark, root))


def approx_distinct_players(spark: SparkSession, root: str) -> DataFrame:
    """Per platform and month: estimated distinct players and exact records."""
    return history.approx_distinct_players(_snapshots(spark, root))


def ladder_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: players entered, departed and stayed since the platform's previous snapshot."""
    return history.ladder_churn(_snapshots(spark, root))


def tier_movements(spark: SparkSession, root: str) -> DataFrame:
    """Between consecutive snapshots: players by the tier they moved from and to."""
    return history.tier_movements(_snapshots(spark, root))


def player_lp_history(spark: SparkSession, root: str) -> DataFrame:
    """Each player's points per snapshot next to their previous appearance."""
    return history.player_lp_history(_snapshots(spark, root))


def tier_promotion_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per platform and month: promotions, demotions, entries and exits between consecutive snapshots."""
    return history.tier_promotion_rates(_snapshots(spark, root))


def lp_decay_events(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive appearances where a player lost points without playing any game."""
    return history.lp_decay_events(_snapshots(spark, root))


def player_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per player and platform: longest and current run of consecutive snapshots on the ladder."""
    return history.player_streaks(_snapshots(spark, root))


def snapshot_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per platform: snapshots taken, latest collection and gaps between snapshots."""
    return history.snapshot_freshness(_snapshots(spark, root))


def player_career_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per player: appearances, first and last seen, best tier, peak and latest name."""
    return history.player_career_summary(_snapshots(spark, root))



def _fetches(spark: SparkSession, root: str) -> DataFrame:
    return responses.read_league_payloads(read_table(spark, root, "ladder_payloads"))


def _run_fetches(spark: SparkSession, root: str) -> DataFrame:
    return responses.fetches_by_run(read_table(spark, root, "ladder_payloads"))


def _lookups(spark: SparkSession, root: str) -> DataFrame:
    return responses.parse_account_lookups(read_table(spark, root, "account_lookups"))


def read_league_payloads(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct league fetch with body validity and typed entries."""
    return _fetches(spark, root)


def read_accounts(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct account lookup with the name and tag of successful ones."""
    return responses.read_accounts(read_table(spark, root, "account_lookups"))


def flatten_league_entries(spark: SparkSession, root: str) -> DataFrame:
    """One row per entry of every successful league response."""
    return entries.flatten_league_entries(_fetches(spark, root))


def cap_league_entries(spark: SparkSession, root: str) -> DataFrame:
    """The entries each league's cap keeps, with their cap rank."""
    return entries.cap_league_entries(_fetches(spark, root), read_table(spark, root, "leagues"))


def entry_field_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per successful response: missing and defaulted entry fields."""
    return entries.entry_field_gaps(_fetches(spark, root))


def master_cap_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Per master response: the lowest kept points and the ties at the cut."""
    return entries.master_cap_cutoff(_fetches(spark, root), read_table(spark, root, "leagues"))


def cross_league_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Players listed more than once in one run's league responses."""
    flat = entries.flatten_league_entries(_fetches(spark, root))
    return entries.cross_league_duplicates(flat, read_table(spark, root, "leagues"))


def landing_delays(spark: SparkSession, root: str) -> DataFrame:
    """Per platform and day: how late league responses reached storage."""
    return monitoring.landing_delays(read_table(spark, root, "ladder_payloads"))


def lookup_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per platform and day: account lookups made, failed and rate-limited."""
    return monitoring.lookup_failure_rates(
        read_table(spark, root, "account_lookups"), read_table(spark, root, "ladder_payloads")
    )


def rate_limit_report(spark: SparkSession, root: str) -> DataFrame:
    """Per hour and request kind: requests made and how many hit the rate limit."""
    return monitoring.rate_limit_report(
        read_table(spark, root, "ladder_payloads"), read_table(spark, root, "account_lookups")
    )


def upsert_accounts(spark: SparkSession, root: str, target: "str | None" = None) -> DataFrame:
    """Merge all landed lookups into the accounts table and return it."""
    return accounts.upsert_accounts_table(spark, _lookups(spark, root), target or fresh_dir(spark, "accounts"))


def account_name_history(spark: SparkSession, root: str, target: "str | None" = None) -> DataFrame:
    """Bring the table of each player's display names, as validity intervals, up to date and return it."""
    lookups = _lookups(spark, root)
    return accounts.update_name_history_table(spark, lookups, lookups, target or fresh_dir(spark, "name-history"))


def name_change_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per platform and month: players who changed their display name and how many changes."""
    return accounts.name_change_frequency(_lookups(spark, root), read_table(spark, root, "ladder_payloads"))


def current_names_for_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot record with its player's current display name."""
    return accounts.current_names_for_snapshots(_snapshots(spark, root), accounts.latest_accounts(_lookups(spark, root)))


def _collected(spark: SparkSession, root: str) -> DataFrame:
    return collect.collect_raw_snapshots(_run_fetches(spark, root), _lookups(spark, root), read_table(spark, root, "leagues"))


def collect_raw_snapshots(spark: SparkSession, root: str, target: "str | None" = None) -> DataFrame:
    """Collect each run's raw records, write one document per run into the target, and read them back."""
    path = target or fresh_dir(spark, "raw-snapshots")
    if not collect.write_raw_snapshots(spark, _collected(spark, root), path):
        return spark.createDataFrame([], collect.RAW_SNAPSHOT)
    return collect.read_raw_snapshots(spark, path)


def run_tier_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per collection run and tier: mean win rate, mean points and player count."""
    return collect.run_tier_summary(_collected(spark, root))


def run_tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per collection run: each tier's share of the collected players."""
    return collect.run_tier_distribution(_collected(spark, root))


def collection_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per run and league: entries listed, kept by the cap and collected."""
    return collect.collection_counts(
        _run_fetches(spark, root), _collected(spark, root), read_table(spark, root, "leagues")
    )


def failed_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Per run: failed league fetches and failed account lookups."""
    return collect.failed_lookups(_run_fetches(spark, root), _lookups(spark, root), read_table(spark, root, "leagues"))


def repair_raw_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each run's raw records, with names from other runs where its own lookups failed."""
    return repair.repair_raw_snapshots(_run_fetches(spark, root), _lookups(spark, root), read_table(spark, root, "leagues"))


def plan_account_lookups(spark: SparkSession, root: str) -> DataFrame:
    """The next account lookups of all listed players, missing and oldest names first."""
    return lookups.plan_account_lookups(
        _run_fetches(spark, root),
        read_table(spark, root, "account_lookups"),
        read_table(spark, root, "leagues"),
        read_table(spark, root, "platforms"),
    )


def replay_ladder_runs(spark: SparkSession, root: str, target: "str | None" = None) -> DataFrame:
    """Carry out all landed runs, those during outages included, on the target's tables; returns their outcomes."""
    checkpoint_root(spark)
    payloads = read_table(spark, root, "ladder_payloads").unionByName(read_table(spark, root, "outage_payloads"))
    return replay.replay_ladder_runs(
        spark,
        payloads,
        read_table(spark, root, "account_lookups"),
        read_table(spark, root, "leagues"),
        target or fresh_dir(spark, "replay"),
    )


def rebuild_ladder_history(spark: SparkSession, root: str, target: "str | None" = None) -> DataFrame:
    """Rebuild the daily ladders from stored object versions into the target; returns the history."""
    checkpoint_root(spark)
    return versions.rebuild_ladder_history(
        spark,
        read_table(spark, root, "object_versions"),
        read_table(spark, root, "platforms"),
        target or fresh_dir(spark, "ladder-history"),
    )


def publish_latest_good_versions(spark: SparkSession, root: str, target: "str | None" = None) -> DataFrame:
    """Publish the players of each platform's latest stored version that passes the gate; returns them."""
    checkpoint_root(spark)
    stored = read_table(spark, root, "object_versions")
    return versions.publish_latest_good_versions(spark, stored, target or fresh_dir(spark, "good-versions"))


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_files")


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_manifest")


def erase_closed_accounts(spark: SparkSession, root: str, target: "str | None" = None) -> DataFrame:
    """Write the ladder history and stored documents without closed accounts; returns what was erased from each."""
    return erasure.erase_closed_accounts(
        spark,
        read_table(spark, root, "account_lookups"),
        _snapshots(spark, root),
        read_table(spark, root, "object_versions"),
        _manifest(spark, root),
        _files(spark, root),
        target or fresh_dir(spark, "erasure"),
    )


def scan_file_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Stored snapshot objects with their sizes and times, without their contents."""
    return documents.scan_file_sizes(_files(spark, root))


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stored snapshot objects read whole as UTF-8 text."""
    return documents.scan_documents(_files(spark, root))


def unexpected_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Stored objects that no manifest row expects."""
    return quality.unexpected_snapshot_files(_files(spark, root), _manifest(spark, root))


def check_snapshot_quality(spark: SparkSession, root: str) -> DataFrame:
    """The gate's verdict for every expected snapshot document."""
    return quality.check_snapshot_quality(_manifest(spark, root), _files(spark, root))


def gate_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per platform: documents passing the gate and failing at each check."""
    manifest = _manifest(spark, root)
    return quality.gate_failure_summary(quality.check_snapshot_quality(manifest, _files(spark, root)), manifest)


def read_snapshot_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw records of every document that passes the gate."""
    return publish.read_snapshot_records(_manifest(spark, root), _files(spark, root))


def process_snapshots(
    spark: SparkSession, root: str, target: "str | None" = None, serving_url: "str | None" = None
) -> DataFrame:
    """Gate and publish the landed documents into the target; returns the processed players."""
    targets = publish.PublishTargets(target or fresh_dir(spark, "publish"), jdbc_url=serving_url)
    return publish.process_snapshots(spark, _manifest(spark, root), _files(spark, root), targets)


def write_snapshots(spark: SparkSession, root: str, target: "str | None" = None, layout: str = "lines") -> DataFrame:
    """Write every snapshot as a JSON document into the target and read the documents back."""
    path = target or fresh_dir(spark, "snapshots")
    document_sink.write_documents(_snapshots(spark, root), path, "snapshot_id", layout=layout)
    return document_sink.read_documents(spark, path, PLAYER_SNAPSHOTS, layout=layout)


def backfill_tier_summaries(spark: SparkSession, root: str, target: "str | None" = None) -> DataFrame:
    """Recompute all tier summaries into a table partitioned by platform and date."""
    return publish.backfill_tier_summaries(spark, _snapshots(spark, root), target or fresh_dir(spark, "tier-summaries"))


def daily_ladder_run(
    spark: SparkSession, root: str, target: "str | None" = None, serving_url: "str | None" = None
) -> DataFrame:
    """Collect, gate and publish into the target; returns the per-document report."""
    targets = publish.PublishTargets(target or fresh_dir(spark, "daily"), jdbc_url=serving_url)
    return daily.daily_ladder_run(
        spark,
        read_table(spark, root, "ladder_payloads"),
        read_table(spark, root, "account_lookups"),
        read_table(spark, root, "leagues"),
        _manifest(spark, root),
        _files(spark, root),
        targets,
    )


def ingest_payloads_incremental(spark: SparkSession, root: str, target: "str | None" = None) -> DataFrame:
    """Stream the landed league responses into the entries table; returns the entries ingested."""
    paths = ingest_stream.IngestPaths(target or fresh_dir(spark, "ingest"))
    ingest_stream.ingest_payloads(spark, stream_source(root, "ladder_payloads"), paths)
    return ingest_stream.current_entries(spark, paths)


def stream_tier_summary(spark: SparkSession, root: str, target: "str | None" = None) -> DataFrame:
    """Stream the snapshot records into per-snapshot tier summaries; returns the current summaries."""
    paths = summary_stream.SummaryPaths(target or fresh_dir(spark, "stream-summary"))
    summary_stream.stream_tier_summary(spark, stream_source(root, "player_snapshots"), paths)
    return summary_stream.current_tier_summaries(spark, paths)


def stream_snapshot_gate(spark: SparkSession, root: str, target: "str | None" = None) -> DataFrame:
    """Stream the stored objects through the gate against the manifest; returns the current verdicts."""
    paths = gate_stream.GatePaths(target or fresh_dir(spark, "stream-gate"))
    manifest = _manifest(spark, root)
    gate_stream.stream_snapshot_gate(spark, stream_source(root, "snapshot_files"), manifest, paths)
    return gate_stream.current_verdicts(spark, manifest, paths)
