"""Snapshot statistics, leaderboards, quantiles and history checked against reference SQL."""

import pytest

from ladderlake import jobs
from ladderlake.operators import accounts, history, leaderboards, quantiles, snapshots, trends
from tests.oracle import assert_same_rows, duck

CASES = [
    (jobs.tier_summary, snapshots.TIER_SUMMARY_SQL),
    (jobs.rank_summary, snapshots.RANK_SUMMARY_SQL),
    (jobs.player_win_rates, snapshots.PLAYER_WIN_RATES_SQL),
    (jobs.tier_distribution, snapshots.TIER_DISTRIBUTION_SQL),
    (jobs.tier_cutoffs, snapshots.TIER_CUTOFFS_SQL),
    (jobs.win_rate_histogram, snapshots.WIN_RATE_HISTOGRAM_SQL),
    (jobs.lp_rank_within_tier, snapshots.LP_RANK_WITHIN_TIER_SQL),
    (jobs.duplicate_player_entries, snapshots.DUPLICATE_PLAYER_ENTRIES_SQL),
    (jobs.top_players, leaderboards.TOP_PLAYERS_SQL),
    (jobs.current_leaderboards, leaderboards.CURRENT_LEADERBOARDS_SQL),
    (jobs.lp_quantiles, quantiles.LP_QUANTILES_SQL),
    (jobs.daily_tier_summary, history.DAILY_TIER_SUMMARY_SQL),
    (jobs.distinct_players_by_month, history.DISTINCT_PLAYERS_BY_MONTH_SQL),
    (jobs.ladder_churn, history.LADDER_CHURN_SQL),
    (jobs.tier_movements, history.TIER_MOVEMENTS_SQL),
    (jobs.player_lp_history, history.PLAYER_LP_HISTORY_SQL),
    (jobs.player_career_summary, history.PLAYER_CAREER_SUMMARY_SQL),
    (jobs.player_streaks, history.PLAYER_STREAKS_SQL),
    (jobs.lp_decay_events, history.LP_DECAY_EVENTS_SQL),
    (jobs.tier_promotion_rates, history.TIER_PROMOTION_RATES_SQL),
    (jobs.snapshot_freshness, history.SNAPSHOT_FRESHNESS_SQL),
    (jobs.shared_display_names, accounts.SHARED_DISPLAY_NAMES_SQL),
    (jobs.tier_cutoff_trends, trends.TIER_CUTOFF_TRENDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["root_small", "root_odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root), sql)
