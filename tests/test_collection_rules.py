"""Collection rules on a small hand-built ladder, and the laws of the accounts merge."""

import json

import pytest
from pyspark.sql import functions as F

from ladderlake.operators import accounts
from ladderlake.plans import collect
from ladderlake.schemas import ACCOUNT_LOOKUPS, LADDER_PAYLOADS, LEAGUES
from ladderlake.sources.responses import fetches_by_run, parse_account_lookups
from ladderlake.tables import read_table
from tests.oracle import data_root, spark_rows

# Made-up ladder for the test: (league, puuid, points, wins, losses); None means the field is absent.
LADDER = [
    ("challenger", "c1", 1500, 60, 40),
    ("challenger", "c2", 1300, 75, 25),
    ("challenger", "", 1200, 10, 10),
    ("grandmaster", "g1", None, 50, 50),
    ("grandmaster", "g2", 800, 0, 0),
    ("grandmaster", "g3", 700, None, 5),
    ("grandmaster", "g4", 650, 9, 1),
    ("master", "m1", 300, 30, 70),
    ("master", "m2", 500, 55, 45),
    ("master", "m3", 300, 90, 10),
    ("master", "m4", 400, 25, 75),
    ("master", "m5", 100, 1, 1),
]


def _entry(puuid, points, wins, losses):
    e = {"puuid": puuid, "rank": "I", "veteran": False, "miniSeries": {"wins": 1}}
    for key, value in (("leaguePoints", points), ("wins", wins), ("losses", losses)):
        if value is not None:
            e[key] = value
    return e


def _payloads(spark, run_id, fetch_base, broken=False, failed_league=None):
    rows = []
    for i, league in enumerate(("challenger", "grandmaster", "master")):
        body = json.dumps({"tier": league.upper(), "entries": [_entry(*x[1:]) for x in LADDER if x[0] == league]})
        status = 200
        if league == failed_league:
            status, body = 503, '{"status":{"status_code":503}}'
        if broken and league == "master":
            body = body[:-7]
        row = (fetch_base + i, run_id, "kr", league, None, None, status, body)
        rows += [row, row]
    return spark.createDataFrame(rows, LADDER_PAYLOADS)


def _lookups(spark, run_id, base):
    rows = []
    for i, (_, puuid, *_rest) in enumerate(LADDER):
        if not puuid:
            continue
        status, body = 200, {"puuid": puuid, "gameName": f"n{puuid}", "tagLine": "KR1"}
        if puuid == "g4":
            body["tagLine"] = ""
        if puuid == "m2":
            status, body = 429, {"status": {"status_code": 429}}
        if puuid == "c2":
            body["gameName"] = "소환사"
        rows.append((base + i, run_id, puuid, None, status, json.dumps(body, ensure_ascii=False)))
    return spark.createDataFrame(rows + rows[:3], ACCOUNT_LOOKUPS)


@pytest.fixture
def ladder(spark):
    leagues = spark.createDataFrame([("challenger", 1, None), ("grandmaster", 2, None), ("master", 3, 3)], LEAGUES)
    payloads = _payloads(spark, 1, 100).unionByName(_payloads(spark, 2, 200, broken=True)).unionByName(
        _payloads(spark, 3, 300, failed_league="grandmaster")
    )
    lookups = _lookups(spark, 1, 1000).unionByName(_lookups(spark, 2, 2000)).unionByName(_lookups(spark, 3, 3000))
    fetches = fetches_by_run(payloads)
    parsed = parse_account_lookups(lookups)
    return fetches, parsed, leagues


def test_hand_computed_ladder(ladder):
    fetches, lookups, leagues = ladder
    records = collect.collect_raw_snapshots(fetches, lookups, leagues)
    run1 = records.where("run_id = 1")
    names = sorted(r.summonerName for r in run1.collect())
    assert names == ["nc1#KR1", "ng1#KR1", "ng2#KR1", "ng3#KR1", "nm1#KR1", "nm4#KR1", "소환사#KR1"]
    assert records.where("run_id = 2").count() == 0
    summary = {r.tier: r for r in collect.run_tier_summary(run1).collect()}
    assert summary["CHALLENGER"].averageWinRate == pytest.approx(0.675)
    assert summary["CHALLENGER"].averageLeaguePoints == pytest.approx(1400.0)
    assert summary["GRANDMASTER"].averageWinRate == pytest.approx(0.5)
    assert summary["GRANDMASTER"].averageLeaguePoints == pytest.approx(500.0)
    assert summary["GRANDMASTER"].numberOfPlayers == 3
    assert summary["MASTER"].averageWinRate == pytest.approx(0.275)
    assert summary["MASTER"].averageLeaguePoints == pytest.approx(350.0)
    shares = {r.tier: r for r in collect.run_tier_distribution(run1).collect()}
    assert [shares[t].numberOfPlayers for t in ("CHALLENGER", "GRANDMASTER", "MASTER")] == [2, 3, 2]
    assert shares["GRANDMASTER"].totalPlayers == 7
    assert shares["GRANDMASTER"].percentage == pytest.approx(300 / 7)
    assert sum(r.percentage for r in shares.values()) == pytest.approx(100.0)


def test_counts_and_failures(ladder):
    fetches, lookups, leagues = ladder
    records = collect.collect_raw_snapshots(fetches, lookups, leagues)
    counts = {(r.run_id, r.league): (r.listed, r.capped, r.collected)
              for r in collect.collection_counts(fetches, records, leagues).collect()}
    assert counts[(1, "master")] == (5, 3, 2)
    assert counts[(1, "challenger")] == (3, 3, 2)
    assert counts[(1, "grandmaster")] == (4, 4, 3)
    assert (3, "grandmaster") not in counts and not any(k[0] == 2 for k in counts)
    failed = sorted(tuple(r) for r in collect.failed_lookups(fetches, lookups, leagues).collect())
    assert failed == [(1, "account", "m2", 429), (3, "account", "m2", 429), (3, "league", "grandmaster", 503)]


def test_empty_collection_writes_nothing(spark, ladder, tmp_path):
    fetches, lookups, leagues = ladder
    records = collect.collect_raw_snapshots(fetches, lookups, leagues)
    path = str(tmp_path / "raw")
    assert collect.write_raw_snapshots(spark, records, path)
    back = collect.read_raw_snapshots(spark, path)
    assert sorted(spark_rows(back), key=repr) == sorted(spark_rows(records), key=repr)
    assert not collect.write_raw_snapshots(spark, records.where(F.lit(False)), path)
    assert collect.read_raw_snapshots(spark, path).count() == records.count()
    assert collect.write_raw_snapshots(spark, records.where("run_id = 3"), path)
    assert collect.read_raw_snapshots(spark, path).count() == records.count()


def test_accounts_merge_laws(spark):
    lookups = parse_account_lookups(read_table(spark, data_root("odd"), "account_lookups"))
    parts = [lookups.where(F.pmod(F.xxhash64("lookup_id"), F.lit(3)) == i) for i in range(3)]
    expected = sorted(spark_rows(accounts.latest_accounts(lookups)), key=repr)

    def apply(order, table=None):
        for i in order:
            table = accounts.merge_accounts(table, parts[i])
        return table

    assert sorted(spark_rows(apply([0, 1, 2])), key=repr) == expected
    assert sorted(spark_rows(apply([2, 0, 1, 0])), key=repr) == expected


def test_upsert_table_is_idempotent(spark, tmp_path):
    lookups = parse_account_lookups(read_table(spark, data_root("sf0.01"), "account_lookups"))
    early = lookups.where(F.col("run_id") % 2 == 0)
    path = str(tmp_path / "accounts")
    accounts.upsert_accounts_table(spark, early, path)
    once = sorted(spark_rows(accounts.upsert_accounts_table(spark, lookups, path)), key=repr)
    twice = sorted(spark_rows(accounts.upsert_accounts_table(spark, lookups, path)), key=repr)
    assert once == twice == sorted(spark_rows(accounts.latest_accounts(lookups)), key=repr)


def test_name_history_updates_touched_players_only(spark, tmp_path):
    lookups = parse_account_lookups(read_table(spark, data_root("sf0.01"), "account_lookups"))
    runs = sorted(r.run_id for r in lookups.select("run_id").distinct().collect())
    first = lookups.where(F.col("run_id").isin(runs[: len(runs) // 2]))
    later = lookups.where(~F.col("run_id").isin(runs[: len(runs) // 2]))
    path = str(tmp_path / "names")
    accounts.update_name_history_table(spark, first, first, path)
    updated = accounts.update_name_history_table(spark, lookups, later, path)
    assert sorted(spark_rows(updated), key=repr) == sorted(spark_rows(accounts.account_name_history(lookups)), key=repr)


def test_name_history_absorbs_late_lookups(spark, tmp_path):
    lookups = parse_account_lookups(read_table(spark, data_root("odd"), "account_lookups"))
    runs = sorted(r.run_id for r in lookups.select("run_id").distinct().collect())
    late = lookups.where(F.col("run_id").isin(runs[: len(runs) // 2]))
    early_landed = lookups.where(~F.col("run_id").isin(runs[: len(runs) // 2]))
    path = str(tmp_path / "names")
    accounts.update_name_history_table(spark, early_landed, early_landed, path)
    updated = accounts.update_name_history_table(spark, lookups, late, path)
    assert sorted(spark_rows(updated), key=repr) == sorted(spark_rows(accounts.account_name_history(lookups)), key=repr)
