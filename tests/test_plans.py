"""Physical-plan properties that keep the jobs fast at scale."""

import re

import pytest

from ladderlake import jobs
from tests.oracle import data_root

BATCH_JOBS = [
    jobs.tier_summary, jobs.tier_distribution, jobs.rank_summary, jobs.top_players, jobs.player_win_rates,
    jobs.tier_cutoffs, jobs.lp_rank_within_tier, jobs.win_rate_histogram, jobs.duplicate_player_entries,
    jobs.daily_tier_summary, jobs.ladder_churn, jobs.tier_movements, jobs.player_lp_history,
    jobs.player_career_summary, jobs.current_leaderboards, jobs.distinct_players_by_month,
    jobs.approx_distinct_players, jobs.lp_quantiles, jobs.approx_lp_quantiles, jobs.read_league_payloads,
    jobs.flatten_league_entries, jobs.cap_league_entries, jobs.entry_field_gaps, jobs.master_cap_cutoff,
    jobs.cross_league_duplicates, jobs.read_accounts, jobs.account_name_history,
    jobs.current_names_for_snapshots, jobs.landing_delays, jobs.lookup_failure_rates, jobs.rate_limit_report,
    jobs.run_tier_summary, jobs.run_tier_distribution, jobs.collection_counts, jobs.failed_lookups,
    jobs.scan_file_sizes, jobs.scan_documents, jobs.unexpected_snapshot_files, jobs.check_snapshot_quality,
    jobs.gate_failure_summary, jobs.read_snapshot_records, jobs.player_streaks, jobs.snapshot_freshness,
    jobs.lp_decay_events, jobs.tier_promotion_rates, jobs.name_change_frequency,
    jobs.shared_display_names, jobs.tier_cutoff_trends,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, data_root("sf0.01")))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_scan_reads_only_needed_columns(spark):
    df = jobs.tier_summary(spark, data_root("sf0.01"))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", df._jdf.queryExecution().explainString(mode))
    assert schemas
    for schema in schemas:
        assert "summonerName" not in schema and "puuid" not in schema


def test_top_k_limits_before_the_shuffle(spark):
    df = jobs.top_players(spark, data_root("sf0.01"))
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def _exchange_inputs(spark, df) -> list:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    return re.findall(r"\) (?:Exchange|BroadcastExchange)\s*\nInput \[\d+\]: \[([^\]]*)\]", text)


def test_gate_does_not_shuffle_document_contents(spark):
    inputs = _exchange_inputs(spark, jobs.check_snapshot_quality(spark, data_root("sf0.01")))
    assert inputs
    assert not any("content" in cols for cols in inputs)


def test_lookup_bodies_are_parsed_once(spark):
    from ladderlake.plans.collect import named_lookups
    from ladderlake.sources.responses import parse_account_lookups
    from ladderlake.tables import read_table

    lookups = parse_account_lookups(read_table(spark, data_root("sf0.01"), "account_lookups"))
    plan = named_lookups(lookups)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
