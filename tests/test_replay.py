"""Runs carried out one after another, names repaired from other runs, and ladders rebuilt from stored versions."""

import json
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from ladderlake import jobs
from ladderlake.plans import repair, replay
from ladderlake.schemas import ACCOUNT_LOOKUPS, LADDER_PAYLOADS, LEAGUES
from ladderlake.sources.responses import fetches_by_run, parse_account_lookups
from ladderlake.tables import read_table
from tests.gate_reference import judge
from tests.oracle import assert_rows_close, assert_same_rows, data_root, duck, spark_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_outcomes_and_repairs_match_sql(spark, sf):
    root = data_root(sf)
    assert_same_rows(jobs.replay_ladder_runs(spark, root), duck(root), replay.REPLAY_LADDER_RUNS_SQL)
    repaired = jobs.repair_raw_snapshots(spark, root)
    assert_same_rows(repaired, duck(root), repair.REPAIR_RAW_SNAPSHOTS_SQL)
    own = repaired.where("name_run_id = run_id").drop("name_run_id")
    assert_rows_close(spark_rows(own), spark_rows(jobs.collect_raw_snapshots(spark, root)))


def test_later_calls_go_on_where_earlier_ones_ended(spark, tmp_path):
    root = data_root("sf0.01")
    payloads = read_table(spark, root, "ladder_payloads").unionByName(read_table(spark, root, "outage_payloads"))
    lookups, leagues = read_table(spark, root, "account_lookups"), read_table(spark, root, "leagues")
    starts = sorted((r.at, r.run_id) for r in payloads.groupBy("run_id").agg(F.min("fetched_at").alias("at")).collect())
    half = [run for _, run in starts[: len(starts) // 2]]
    call = lambda rows, place: replay.replay_ladder_runs(spark, rows, lookups, leagues, str(tmp_path / place))
    once = spark_rows(call(payloads, "once"))
    first = spark_rows(call(payloads.where(F.col("run_id").isin(half)), "twice"))
    second = spark_rows(call(payloads.where(~F.col("run_id").isin(half)), "twice"))
    assert_rows_close(first + second, once)
    # Seen runs are not carried out again, and the tables are the same either way.
    assert_rows_close(spark_rows(call(payloads, "twice")), once)
    current = [spark_rows(replay.current_snapshots(spark, str(tmp_path / place))) for place in ("once", "twice")]
    assert_rows_close(*current)
    last = {}
    for run, platform, started, _, snapshot, players in sorted(once, key=lambda r: (r[2], r[0])):
        last[platform] = (snapshot, players)
    held = defaultdict(int)
    for row in current[0]:
        held[row[0], row[1]] += 1
    assert held == {(platform, run): n for platform, (run, n) in last.items() if run is not None}


NOON = datetime(2026, 5, 1, 12, tzinfo=timezone.utc)


def landed(spark, runs):
    """Made-up responses and lookups: run, hour, body, and per listed player the name found, if any."""
    payloads = [(run, run, "kr", "challenger", NOON + timedelta(hours=hour), None, 200, body) for run, hour, body, _ in runs]
    lookups = [
        (10 * run + i, run, player, NOON + timedelta(hours=hour, minutes=1), 200 if name else 429,
         json.dumps({"gameName": name, "tagLine": "KR"}) if name else None)
        for run, hour, _, names in runs for i, (player, name) in enumerate(names.items())
    ]
    return spark.createDataFrame(payloads, LADDER_PAYLOADS), spark.createDataFrame(lookups, ACCOUNT_LOOKUPS)


def ladder(*players):
    return json.dumps({"entries": [{"puuid": p, "leaguePoints": 5, "rank": "I", "wins": 1, "losses": 1} for p in players]})


def test_outcomes_worked_by_hand(spark, tmp_path):
    payloads, lookups = landed(spark, [
        (1, 0, ladder("a"), {"a": None}), (2, 1, ladder("a", "b"), {"a": "Ann", "b": "Bo"}), (3, 2, "{}", {}),
        (4, 3, "<html>", {}), (5, 4, ladder("b"), {"b": "Bea"}), (6, 5, ladder("c"), {}),
    ])
    leagues = spark.createDataFrame([("challenger", 1, None)], LEAGUES)
    path = str(tmp_path / "ladder")
    early, late = payloads.where("run_id < 5"), payloads.where("run_id >= 5")
    found = [tuple(r)[0:1] + tuple(r)[3:] for r in replay.replay_ladder_runs(spark, early, lookups, leagues, path).collect()]
    assert sorted(found) == [(1, "missing", None, 0), (2, "new", 2, 2), (3, "kept", 2, 2), (4, "aborted", 2, 2)]
    found = [tuple(r)[0:1] + tuple(r)[3:] for r in replay.replay_ladder_runs(spark, late, lookups, leagues, path).collect()]
    assert sorted(found) == [(5, "new", 5, 1), (6, "kept", 5, 1)]
    assert [r.summonerName for r in replay.current_snapshots(spark, path).collect()] == ["Bea#KR"]
    assert replay.replay_ladder_runs(spark, payloads.limit(0), lookups, leagues, str(tmp_path / "none")).count() == 0


def test_repairs_worked_by_hand(spark):
    # Player a: looked up before and after run 3. Player b: only later. Player c: never.
    payloads, lookups = landed(spark, [
        (1, 0, "{}", {"a": "Old"}), (2, 1, "{}", {"a": "Recent"}), (3, 2, ladder("a", "b", "c", "a"), {"a": None, "b": None}),
        (4, 3, ladder("a"), {"a": "New", "b": "Next"}), (5, 4, "{}", {"b": "Last"}),
    ])
    leagues = spark.createDataFrame([("challenger", 1, None)], LEAGUES)
    found = repair.repair_raw_snapshots(fetches_by_run(payloads), parse_account_lookups(lookups), leagues)
    assert sorted((r.run_id, r.puuid, r.summonerName, r.name_run_id) for r in found.collect()) == [
        (3, "a", "Recent#KR", 2), (3, "a", "Recent#KR", 2), (3, "b", "Next#KR", 4), (4, "a", "New#KR", 4)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_history_matches_plain_python(spark, sf):
    root = data_root(sf)
    zones = {r.platform: r.time_zone for r in read_table(spark, root, "platforms").collect()}
    stored = read_table(spark, root, "object_versions").withColumn("micros", F.unix_micros("written_at")).collect()
    from zoneinfo import ZoneInfo

    shown = {}
    for v in sorted(stored, key=lambda v: (v.micros, v.version_id)):
        if judge("array", bytes(v.content))[2] is None:
            day = datetime.fromtimestamp(v.micros // 1_000_000, ZoneInfo(zones[v.platform])).date()
            shown[v.platform, day] = v
    want = [
        (platform, day, v.version_id, r.get("tier") or ("CHALLENGER" if v.object_name == "challengers.json" else None),
         *(r.get(name) for name in ("summonerName", "puuid", "leaguePoints", "rank", "wins", "losses")))
        for (platform, day), v in shown.items() for r in json.loads(v.content)
    ]
    assert_rows_close(spark_rows(jobs.rebuild_ladder_history(spark, root)), want)
