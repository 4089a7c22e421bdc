"""The command-line entry lists every job and writes a job's result."""

from ladderlake import __main__ as cli
from ladderlake import jobs


def test_every_job_is_runnable_from_the_command_line():
    registry = cli.available_jobs()
    assert "tier_summary" in registry and "daily_ladder_run" in registry
    assert all(not name.startswith("_") for name in registry)
    assert registry["tier_summary"] is jobs.tier_summary


def test_writes_result(spark, root_small, tmp_path):
    out = str(tmp_path / "cutoffs")
    assert cli.main(["tier_cutoffs", root_small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == jobs.tier_cutoffs(spark, root_small).count()
