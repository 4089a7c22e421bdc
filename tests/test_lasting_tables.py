"""Tables that live on between runs: merged, extended, and unharmed by a failed write."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ladderlake import __main__ as cli
from ladderlake.operators import accounts, trends

LOOKUPS = "puuid string, lookup_id long, run_id long, fetched_at timestamp, gameName string, tagLine string, body_ok boolean"


def _lookups(spark, *rows):
    """Lookups of made-up players: id, number of the lookup, name."""
    return spark.createDataFrame([(p, i, i, datetime(2026, 1, i), name, "EU", name is not None) for p, i, name in rows], LOOKUPS)


def test_a_failed_write_leaves_the_tables_readable(spark, tmp_path):
    first = _lookups(spark, ("a", 1, "Ann"), ("b", 2, "Bob"))
    broken = _lookups(spark, ("a", 3, "Eve"), ("c", 4, "Cid")).withColumn(
        "gameName", F.when(F.col("puuid") == "c", F.raise_error(F.lit("lost")).cast("string")).otherwise(F.col("gameName"))
    )
    names, history = str(tmp_path / "accounts"), str(tmp_path / "history")
    accounts.upsert_accounts_table(spark, first, names)
    accounts.update_name_history_table(spark, first, first, history)
    with pytest.raises(Exception, match="lost"):
        accounts.upsert_accounts_table(spark, broken, names)
    with pytest.raises(Exception, match="lost"):
        accounts.update_name_history_table(spark, broken, broken, history)
    for path in (names, history):
        assert {r["gameName"] for r in spark.read.parquet(path).collect()} == {"Ann", "Bob"}


def test_batches_merge_and_an_empty_one_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "accounts")
    assert accounts.upsert_accounts_table(spark, _lookups(spark, ("a", 1, None)), path).count() == 0
    accounts.upsert_accounts_table(spark, _lookups(spark, ("a", 2, "Ann"), ("b", 3, "Bob")), path)
    accounts.upsert_accounts_table(spark, _lookups(spark, ("a", 4, "Eve")), path)
    table = accounts.upsert_accounts_table(spark, _lookups(spark, ("b", 5, None)), path)
    assert {(r["puuid"], r["gameName"]) for r in table.collect()} == {("a", "Eve"), ("b", "Bob")}


@pytest.mark.parametrize("job", ["upsert_accounts", "account_name_history", "stream_tier_summary"])
def test_a_second_run_goes_on_from_the_first(spark, root_small, tmp_path, job):
    results = [str(tmp_path / "first"), str(tmp_path / "second")]
    for out in results:
        assert cli.main([job, root_small, "--target", str(tmp_path / "kept"), "--out", out]) == 0
    first, second = map(spark.read.parquet, results)
    assert first.count() == second.count() > 0 and first.exceptAll(second).isEmpty()


def test_jobs_that_write_nothing_take_no_target(root_small):
    with pytest.raises(SystemExit):
        cli.main(["tier_summary", root_small, "--target", "x"])


def test_cutoff_trend_worked_by_hand(spark):
    day = lambda n: datetime(2026, 1, n)
    rows = [("kr", 1, "MASTER", 100, day(1)), ("kr", 1, "MASTER", 500, day(1)), ("kr", 2, "MASTER", 120, day(3)), ("kr", 3, "GRANDMASTER", 300, day(4))]
    df = spark.createDataFrame(rows, "platform string, snapshot_id long, tier string, leaguePoints long, collected_at timestamp")
    found = {r["tier"]: tuple(r)[2:] for r in trends.tier_cutoff_trends(df).collect()}
    # Ten points a day, and eight days from the last cutoff to a week after the latest snapshot.
    assert found["MASTER"] == (2, 120, pytest.approx(10), pytest.approx(200))
    assert found["GRANDMASTER"] == (1, 300, None, None)
