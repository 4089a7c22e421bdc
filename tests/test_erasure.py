"""Erasing closed accounts, against a plain-Python reading of every stored object."""

import json
from collections import Counter

import duckdb
import pytest

from ladderlake.plans import erasure
from ladderlake.tables import read_table
from tests.gate_reference import judge


def rows(root, table, columns):
    return duckdb.connect().execute(f"SELECT {columns} FROM read_parquet('{root}/{table}.parquet')").fetchall()


def expected_report(root):
    latest = {}
    for puuid, fetched_at, lookup_id, status in rows(root, "account_lookups", "puuid, fetched_at, lookup_id, status"):
        if status in (200, 404) and puuid is not None:
            latest[puuid] = max(latest.get(puuid, (fetched_at, lookup_id, status)), (fetched_at, lookup_id, status))
    closed = {puuid for puuid, (_, _, status) in latest.items() if status == 404}
    count = Counter((str(i), p in closed) for i, p in rows(root, "player_snapshots", "snapshot_id, puuid"))
    report = {("player_snapshots", i): (count[i, False], count[i, True], False) for i, _ in count}
    layouts = dict(rows(root, "snapshot_manifest", "path, layout"))
    stored = [("object_versions", str(v), "array", c) for v, c in rows(root, "object_versions", "version_id, content")]
    stored += [("snapshot_files", p, layouts.get(p), c) for p, c in rows(root, "snapshot_files", "path, content")]
    for source, name, layout, content in stored:
        if layout is None or judge(layout, content)[1] is None:
            report[source, name] = (None, None, True)
            continue
        text = content.decode()
        records = json.loads(text) if layout == "array" else [json.loads(line) for line in text.split("\n") if line.strip(" \t\r")]
        gone = [isinstance(r, dict) and r.get("puuid") in closed for r in records]
        report[source, name] = (gone.count(False), gone.count(True), False)
    return report


@pytest.mark.parametrize("which", ["root_small", "root_odd"])
def test_erases_all_closed_accounts_once(spark, request, tmp_path, which):
    root = request.getfixturevalue(which)
    names = ("account_lookups", "player_snapshots", "object_versions", "snapshot_manifest", "snapshot_files")
    lookups, history, versions, manifest, files = (read_table(spark, root, name) for name in names)

    def run(target, *tables):
        found = erasure.erase_closed_accounts(spark, lookups, *tables, str(target)).collect()
        assert len(found) == len({r[:2] for r in found})
        return {(r.source, r.object): (r.kept, r.erased, r.quarantined) for r in found}

    report = run(tmp_path / "first", history, versions, manifest, files)
    assert report == expected_report(root)
    assert sum(erased or 0 for _, erased, _ in report.values()) > 0

    cleaned = [spark.read.parquet(str(tmp_path / "first" / name)) for name in ("player_snapshots", "object_versions", "snapshot_files")]
    versions, files = (t.drop("layout", "kept", "erased", "quarantined") for t in cleaned[1:])
    again = run(tmp_path / "second", cleaned[0], versions, manifest, files)
    kept = {name: (k, None if k is None else 0, q) for name, (k, _, q) in report.items() if k != 0 or name[0] != "player_snapshots"}
    assert again == kept


def test_other_elements_keep_their_text():
    text = ' [ {"puuid":"a", "x": 1.50},\n"],", 1e400 ,{"puuid":"é"}, null, [1, {"b":[]}] ] '
    assert erasure.without_elements(text, [0, 2]) == '["],",{"puuid":"é"},null,[1, {"b":[]}]]'
    assert erasure.without_elements("[1]", [0]) == "[]"
