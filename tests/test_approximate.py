"""Approximate queries stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from ladderlake import jobs
from tests.oracle import data_root


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_approx_lp_quantiles_rank_error(spark, sf):
    root = data_root(sf)
    rows = pq.read_table(f"{root}/player_snapshots.parquet", columns=["platform", "tier", "leaguePoints"]).to_pylist()
    groups = defaultdict(list)
    for r in rows:
        if r["leaguePoints"] is not None:
            groups[(r["platform"], r["tier"])].append(r["leaguePoints"])
    got = {(r.platform, r.tier): r for r in jobs.approx_lp_quantiles(spark, root).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].n == n
        for q in (50, 90, 99):
            v = getattr(got[key], f"lp_p{q}")
            lo, hi = bisect_left(values, v) + 1, bisect_right(values, v)
            assert lo <= hi, f"{v} does not occur in {key}"
            target = q * n / 100
            best = min(abs(r - target) for r in (lo, hi, min(max(round(target), lo), hi)))
            assert best <= 0.01 * n + 1


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_approx_distinct_players_within_five_percent(spark, sf):
    root = data_root(sf)
    exact = {(r.platform, r.month): r for r in jobs.distinct_players_by_month(spark, root).collect()}
    approx = {(r.platform, r.month): r for r in jobs.approx_distinct_players(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for key, row in exact.items():
        assert approx[key].records == row.records
        assert abs(approx[key].players_estimate - row.players) <= 0.05 * row.players
