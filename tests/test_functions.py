"""Column functions on small hand-built rows, odd values included."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from ladderlake.functions import (
    display_name,
    floor_div,
    local_date,
    month_start,
    percentage,
    points_or_zero,
    tier_label,
    tier_score,
    utc_date,
    utc_hour,
    win_rate,
)


def test_win_rate_and_defaults(spark):
    rows = [(6, 4), (0, 0), (None, 5), (3, None), (0, 7), (7, 0)]
    df = spark.createDataFrame(rows, "wins bigint, losses bigint")
    got = [r.w for r in df.select(win_rate().alias("w")).collect()]
    assert got == [0.6, None, None, None, 0.0, 1.0]
    pts = spark.createDataFrame([(None,), (0,), (-5,), (1200,)], "leaguePoints bigint")
    assert [r.p for r in pts.select(points_or_zero().alias("p")).collect()] == [0, 0, -5, 1200]


def test_labels_names_and_shares(spark):
    # Made-up names for the test: Hangul, a lone space and a name holding a second '#'.
    df = spark.createDataFrame(
        [("master", "소환사", "KR1"), ("grandmaster", " ", "T"), ("challenger", "a#b", ""), ("master", None, "X")],
        "league string, gameName string, tagLine string",
    )
    got = df.select(tier_label().alias("t"), display_name().alias("n"), tier_score(tier_label()).alias("s")).collect()
    assert [(r.t, r.n, r.s) for r in got] == [
        ("MASTER", "소환사#KR1", 1), ("GRANDMASTER", " #T", 2), ("CHALLENGER", "a#b#", 3), ("MASTER", None, 1),
    ]
    share = spark.range(1).select(percentage(F.lit(1), F.lit(3)).alias("p")).first().p
    assert share == (1 / 3) * 100


@pytest.mark.parametrize("value,divisor,want", [(7, 2, 3), (-7, 2, -4), (0, 5, 0), (-1, 1_000_000, -1), (10, 5, 2)])
def test_floor_div(spark, value, divisor, want):
    got = spark.range(1).select(floor_div(F.lit(value).cast("bigint"), divisor).alias("q")).first().q
    assert got == want


def test_calendar_keys(spark):
    instants = [
        datetime(2026, 3, 31, 23, 59, 59, 999999, tzinfo=timezone.utc),
        datetime(2026, 4, 1, 0, 0, 0, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 30, tzinfo=timezone.utc),
        datetime(2026, 3, 8, 9, 30, tzinfo=timezone.utc),
    ]
    df = spark.createDataFrame([(t,) for t in instants], "ts timestamp")
    got = df.select(
        utc_date("ts").alias("d"), month_start("ts").alias("m"), utc_hour("ts").alias("h"),
        local_date("ts", F.lit("Asia/Seoul")).alias("seoul"),
        local_date("ts", F.lit("America/Los_Angeles")).alias("la"),
    ).collect()
    assert [r.d for r in got] == [date(2026, 3, 31), date(2026, 4, 1), date(1969, 12, 31), date(2026, 3, 8)]
    assert [r.m for r in got] == [date(2026, 3, 1), date(2026, 4, 1), date(1969, 12, 1), date(2026, 3, 1)]
    assert [r.seoul for r in got] == [date(2026, 4, 1), date(2026, 4, 1), date(1970, 1, 1), date(2026, 3, 8)]
    assert [r.la for r in got] == [date(2026, 3, 31), date(2026, 3, 31), date(1969, 12, 31), date(2026, 3, 8)]
    hours = [r.h.replace(tzinfo=timezone.utc) if r.h.tzinfo is None else r.h for r in got]
    assert [h.minute for h in hours] == [0, 0, 0, 0]
