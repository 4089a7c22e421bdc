"""League responses, account lookups, collection and monitoring checked against reference SQL."""

import pytest

from ladderlake import jobs
from ladderlake.operators import accounts, entries, monitoring
from ladderlake.plans import collect, lookups
from ladderlake.sources import responses
from tests.oracle import assert_same_rows, duck

CASES = [
    (jobs.read_league_payloads, entries.READ_LEAGUE_PAYLOADS_SQL),
    (jobs.flatten_league_entries, entries.FLATTEN_LEAGUE_ENTRIES_SQL),
    (jobs.cap_league_entries, entries.CAP_LEAGUE_ENTRIES_SQL),
    (jobs.entry_field_gaps, entries.ENTRY_FIELD_GAPS_SQL),
    (jobs.master_cap_cutoff, entries.MASTER_CAP_CUTOFF_SQL),
    (jobs.cross_league_duplicates, entries.CROSS_LEAGUE_DUPLICATES_SQL),
    (jobs.read_accounts, responses.READ_ACCOUNTS_SQL),
    (jobs.upsert_accounts, accounts.UPSERT_ACCOUNTS_SQL),
    (jobs.account_name_history, accounts.ACCOUNT_NAME_HISTORY_SQL),
    (jobs.current_names_for_snapshots, accounts.CURRENT_NAMES_FOR_SNAPSHOTS_SQL),
    (jobs.name_change_frequency, accounts.NAME_CHANGE_FREQUENCY_SQL),
    (jobs.landing_delays, monitoring.LANDING_DELAYS_SQL),
    (jobs.lookup_failure_rates, monitoring.LOOKUP_FAILURE_RATES_SQL),
    (jobs.rate_limit_report, monitoring.RATE_LIMIT_REPORT_SQL),
    (jobs.collect_raw_snapshots, collect.COLLECT_RAW_SNAPSHOTS_SQL),
    (jobs.run_tier_summary, collect.RUN_TIER_SUMMARY_SQL),
    (jobs.run_tier_distribution, collect.RUN_TIER_DISTRIBUTION_SQL),
    (jobs.collection_counts, collect.COLLECTION_COUNTS_SQL),
    (jobs.failed_lookups, collect.FAILED_LOOKUPS_SQL),
    (jobs.plan_account_lookups, lookups.PLAN_ACCOUNT_LOOKUPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["root_small", "root_odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_name_changes_at_larger_scale(spark):
    from tests.oracle import data_root

    root = data_root("sf0.1")
    assert assert_same_rows(jobs.name_change_frequency(spark, root), duck(root), accounts.NAME_CHANGE_FREQUENCY_SQL) > 0
    assert assert_same_rows(jobs.account_name_history(spark, root), duck(root), accounts.ACCOUNT_NAME_HISTORY_SQL) > 0
