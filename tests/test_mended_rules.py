"""Rules that decide which records count, on small made-up inputs with answers worked out by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ladderlake.functions import first_record_has_key, non_blank_lines, parse_payload, strict_object
from ladderlake.operators.entries import union_leagues
from ladderlake.operators.leaderboards import current_leaderboards
from ladderlake.operators.snapshots import tier_counts, total_players
from ladderlake.schemas import ACCOUNT_BODY, LADDER_PAYLOADS
from ladderlake.sources.responses import read_league_payloads


def test_a_string_that_looks_like_an_object_is_no_first_record(spark):
    texts = ['["{\\"puuid\\":1}", "x"]', '[{"puuid":1}]', ' [ {"a":1}]']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(first_record_has_key("t", "puuid")).collect()] == [False, True, False]


def test_a_line_separator_is_not_blank(spark):
    df = spark.createDataFrame([(" \n \n\t\r\nx",)], "t string")
    assert df.select(non_blank_lines("t")).first()[0] == [" ", "x"]


def test_an_element_that_is_no_object_does_not_void_the_others(spark):
    now = datetime(2026, 1, 1)
    row = {"fetch_id": 1, "run_id": 1, "platform": "kr", "league": "master", "fetched_at": now, "landed_at": now, "status": 200}
    df = spark.createDataFrame([row | {"body": '{"entries":[5,{"puuid":"b","leaguePoints":7}]}'}], LADDER_PAYLOADS)
    entries = read_league_payloads(df).first()["entries"]
    assert [(e["puuid"], e["leaguePoints"]) for e in entries] == [(None, None), ("b", 7)]


@pytest.mark.parametrize("text, name", [
    ('{"gameName":"a"}', "a"), (' {"gameName":"a"}\n', "a"), ('{"gameName":"a"} x', None), ('{"gameName":"a"}]', None),
    ('{"gameName":"a"},{"gameName":"b"}', None), ("null", None), ("[]", None), ('{"gameName":"a"', None), ("", None),
    ('{"gameName":NaN}', None), ('{"_end":"1"}]', None), ('{"gameName":"a","gameName":"b"}', "b"),
])
def test_strict_object_reads_one_whole_object(spark, text, name):
    found = spark.createDataFrame([(text,)], "t string").select(strict_object("t", ACCOUNT_BODY).alias("o")).first()["o"]
    assert (found and found["gameName"]) == name


def test_a_stray_row_of_another_platforms_snapshot_does_not_lead(spark):
    early, late = datetime(2026, 1, 1), datetime(2026, 1, 2)
    rows = [(1, "kr", late, "a", 10), (2, "euw", late, "b", 20), (1, "euw", early, "stray", 99)]
    df = spark.createDataFrame(rows, "snapshot_id long, platform string, collected_at timestamp, puuid string, leaguePoints long")
    df = df.withColumns({"tier": F.lit("MASTER"), "summonerName": F.col("puuid"), "wins": F.lit(1), "losses": F.lit(1)})
    assert {(r["platform"], r["puuid"]) for r in current_leaderboards(df).collect()} == {("kr", "a"), ("euw", "b")}


def test_counts_unions_and_payload_fields(spark):
    df = spark.createDataFrame([(1, "MASTER"), (1, "MASTER"), (2, "CHALLENGER")], "snapshot_id long, tier string")
    assert {tuple(r) for r in tier_counts(df).collect()} == {("MASTER", 2), ("CHALLENGER", 1)}
    assert total_players(df).first()[0] == 3
    assert union_leagues(df, df).count() == 6
    parsed = spark.createDataFrame([('{"a":1}',), ("{a:1}",)], "t string").select(parse_payload("t", "a int")["a"])
    assert [r[0] for r in parsed.collect()] == [1, None]
