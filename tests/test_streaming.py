"""Streaming jobs: results equal the batch jobs, also across restarts, late data and re-landed copies."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from ladderlake import jobs
from ladderlake.streaming import gate, tier_summary
from ladderlake.tables import read_table
from tests.oracle import data_root


def _drip(table_path: str, folder: str, pieces: int, order=None, copies: int = 0):
    """Split a landed table into ``pieces`` Parquet files in ``folder``; optionally re-land ``copies`` rows."""
    table = pq.read_table(table_path)
    n = table.num_rows
    idx = list(range(n)) if order is None else order(n)
    os.makedirs(folder, exist_ok=True)
    size = (n + pieces - 1) // pieces
    for k in range(pieces):
        part = table.take(idx[k * size:(k + 1) * size])
        pq.write_table(part, os.path.join(folder, f"part-{k:03d}.parquet"))
    if copies:
        pq.write_table(table.take(idx[:copies]), os.path.join(folder, f"part-{pieces:03d}-copies.parquet"))


def _files_in(folder):
    return sorted(os.listdir(folder))


def _stage(src_dir, dst_dir, names):
    os.makedirs(dst_dir, exist_ok=True)
    for name in names:
        shutil.copy(os.path.join(src_dir, name), os.path.join(dst_dir, name))


def test_stream_tier_summary_with_late_snapshots(spark, tmp_path):
    root = data_root("sf0.01")
    staged = str(tmp_path / "all")
    # Interleave rows so every snapshot arrives over several batches, in shuffled order.
    _drip(f"{root}/player_snapshots.parquet", staged, pieces=6, order=lambda n: [i for r in range(7) for i in range(r, n, 7)])
    names = _files_in(staged)
    source = str(tmp_path / "landing")
    paths = tier_summary.SummaryPaths(str(tmp_path / "out"))
    _stage(staged, source, names[:3])
    tier_summary.stream_tier_summary(spark, source, paths, max_files_per_trigger=2)
    _stage(staged, source, names[3:])
    tier_summary.stream_tier_summary(spark, source, paths, max_files_per_trigger=2)
    got = {(r.snapshot_id, r.tier): r for r in tier_summary.current_tier_summaries(spark, paths).collect()}
    want = {(r.snapshot_id, r.tier): r for r in jobs.tier_summary(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key].numberOfPlayers == row.numberOfPlayers
        assert got[key].averageWinRate == pytest.approx(row.averageWinRate, rel=1e-12, abs=1e-12)
        assert got[key].averageLeaguePoints == pytest.approx(row.averageLeaguePoints, rel=1e-12, abs=1e-12)


def test_stream_gate_before_anything_lands(spark, tmp_path):
    root = data_root("sf0.01")
    source = tmp_path / "landing"
    source.mkdir()
    manifest = read_table(spark, root, "snapshot_manifest")
    paths = gate.GatePaths(str(tmp_path / "out"))
    gate.stream_snapshot_gate(spark, str(source), manifest, paths)
    verdicts = gate.current_verdicts(spark, manifest, paths).collect()
    assert len(verdicts) == manifest.count()
    assert all(v.failed_check == "exists" and v.length is None for v in verdicts)
    assert gate.handed_to_publishing(spark, paths).count() == 0
