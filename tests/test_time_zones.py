"""Results do not depend on the session time zone."""

import pytest

from ladderlake import jobs
from tests.oracle import data_root, spark_rows

ZONED_JOBS = [
    jobs.daily_tier_summary, jobs.distinct_players_by_month, jobs.landing_delays, jobs.lookup_failure_rates,
    jobs.rate_limit_report, jobs.backfill_tier_summaries, jobs.snapshot_freshness,
]


@pytest.mark.parametrize("job", ZONED_JOBS, ids=[j.__name__ for j in ZONED_JOBS])
def test_same_result_in_any_session_time_zone(spark, job):
    root = data_root("odd")
    utc = sorted(spark_rows(job(spark, root)), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        shifted = sorted(spark_rows(job(spark, root)), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
