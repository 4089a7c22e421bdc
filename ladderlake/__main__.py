"""Run one ladder job from the command line.

    python -m ladderlake tier_summary /data/ladder --show 20
    python -m ladderlake daily_tier_summary s3a://bucket/ladder --out s3a://bucket/reports/daily
    python -m ladderlake upsert_accounts s3a://bucket/ladder --target s3a://bucket/tables/accounts

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and checkpoint settings are taken from spark-submit or spark-defaults.
"""

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ladderlake import jobs


def available_jobs() -> dict:
    """Every public function of ``jobs`` that takes (spark, root)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            found[name] = fn
    return found


def main(argv: "list | None" = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="ladderlake", description="Run one ladder job over a folder of landed tables.")
    parser.add_argument("job", choices=sorted(registry), help="job to run")
    parser.add_argument("root", help="folder holding <table>.parquet for each landed table")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the result as Parquet to this path (overwriting it)")
    parser.add_argument("--target", help="where a writing job keeps its tables, documents or stream state between runs")
    parser.add_argument("--serving-url", help="JDBC address of the database that receives the published summary")
    args = parser.parse_args(argv)
    places = {name: value for name in ("target", "serving_url") if (value := getattr(args, name))}
    if unknown := places.keys() - inspect.signature(registry[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no {' or '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"ladderlake-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.root, **places)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
