"""Payload edge cases, partitioning invariance and error propagation."""

import json

import pytest

from ladderlake import jobs
from ladderlake.plans import collect
from ladderlake.schemas import ACCOUNT_LOOKUPS, LADDER_PAYLOADS, LEAGUES
from ladderlake.sources.responses import fetches_by_run, parse_account_lookups
from ladderlake.tables import read_table
from tests.oracle import assert_rows_close, data_root, spark_rows


def _entries(prefix, n, points=lambda i: 1000 - i):
    return [{"puuid": f"{prefix}{i}", "leaguePoints": points(i), "rank": "I", "wins": 1, "losses": 1} for i in range(n)]


def test_payload_edge_cases(spark):
    leagues = spark.createDataFrame([("challenger", 1, None), ("grandmaster", 2, None), ("master", 3, 100)], LEAGUES)
    # Made-up responses: an empty object, an empty list, 101 master entries with a tie at the cut,
    # 101 challenger entries, and one player listed in two leagues of the same run.
    master = _entries("m", 101, points=lambda i: 500 if i >= 98 else 1000 - i)
    challenger = _entries("c", 101) + [{"puuid": "m0", "leaguePoints": 5, "rank": "I", "wins": 2, "losses": 0}]
    payloads = spark.createDataFrame([
        (1, 10, "kr", "challenger", None, None, 200, json.dumps({"entries": challenger})),
        (2, 10, "kr", "grandmaster", None, None, 200, "{}"),
        (3, 10, "kr", "master", None, None, 200, json.dumps({"entries": master})),
        (4, 11, "kr", "grandmaster", None, None, 200, '{"entries": []}'),
    ], LADDER_PAYLOADS)
    puuids = [e["puuid"] for e in master + challenger]
    lookups = spark.createDataFrame(
        [(i, 10, p, None, 200, json.dumps({"gameName": " " if p == "c1" else f"n{p}", "tagLine": "KR"}))
         for i, p in enumerate(puuids)],
        ACCOUNT_LOOKUPS,
    )
    fetches = fetches_by_run(payloads)
    records = collect.collect_raw_snapshots(fetches, parse_account_lookups(lookups), leagues).collect()
    by_tier = {}
    for r in records:
        by_tier.setdefault(r.tier, []).append(r)
    assert len(by_tier["MASTER"]) == 100
    assert sorted(r.puuid for r in by_tier["MASTER"] if r.leaguePoints == 500) == ["m98", "m99"]
    assert len(by_tier["CHALLENGER"]) == 102
    assert "GRANDMASTER" not in by_tier
    assert sum(1 for r in records if r.puuid == "m0") == 2
    assert [r.summonerName for r in records if r.puuid == "c1"] == [" #KR"]
    counts = {(r.run_id, r.league): (r.listed, r.capped) for r in collect.collection_counts(fetches, spark.createDataFrame(records), leagues).collect()}
    assert counts[(10, "grandmaster")] == (0, 0) and counts[(11, "grandmaster")] == (0, 0)
    assert counts[(10, "master")] == (101, 100)


@pytest.mark.parametrize("job", [jobs.tier_summary, jobs.cap_league_entries, jobs.lp_quantiles, jobs.ladder_churn],
                         ids=lambda j: j.__name__)
def test_input_partitioning_changes_nothing(spark, tmp_path, job):
    root = data_root("odd")
    spread = str(tmp_path)
    for name in ("player_snapshots", "ladder_payloads", "leagues"):
        read_table(spark, root, name).repartition(7).write.parquet(f"{spread}/{name}.parquet")
    assert_rows_close(spark_rows(job(spark, spread)), spark_rows(job(spark, root)))
