"""The snapshot gate, record reading, document scans and document round trips."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ladderlake import jobs
from ladderlake.functions import is_strict_json
from tests.gate_reference import judge, records_of
from tests.oracle import data_root, spark_rows


def _landed(root):
    manifest = pq.read_table(f"{root}/snapshot_manifest.parquet").to_pylist()
    files = {r["path"]: r["content"] for r in pq.read_table(f"{root}/snapshot_files.parquet").to_pylist()}
    return manifest, files


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_gate_matches_plain_python(spark, sf):
    root = data_root(sf)
    manifest, files = _landed(root)
    expected = sorted((m["path"], m["layout"], *judge(m["layout"], files.get(m["path"]))) for m in manifest)
    got = sorted(tuple(r) for r in jobs.check_snapshot_quality(spark, root).collect())
    assert got == expected


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_records_of_passing_documents(spark, sf):
    root = data_root(sf)
    manifest, files = _landed(root)
    expected = []
    for m in manifest:
        content = files.get(m["path"])
        if judge(m["layout"], content)[2] is None:
            expected += [(m["path"], m["run_id"], *r) for r in records_of(m["layout"], content)]
    got = spark_rows(jobs.read_snapshot_records(spark, root))
    assert sorted(got, key=repr) == sorted(expected, key=repr)


# Gate documents written for this test: each is a whole file in the array layout.
GATE_CASES = [
    (None, "exists"),
    (b"", "exists"),
    (b"[]", "min_size"),
    (b"[1234567]", "min_size"),
    (b"[12345678]", "first_record_key"),
    (b'[{"puuid":"a"},', "valid_json"),
    (b"[{'puuid':'a'}]", "valid_json"),
    (b'[{"puuid":"a"}] x', "valid_json"),
    (b'{"puuid":"a"}', "nonempty_array"),
    (b"[        ]", "nonempty_array"),
    (b'[{"x":1},{"puuid":"a"}]', "first_record_key"),
    (b'[{"PUUID":"a"}]', "first_record_key"),
    (b'[{"puuid":"a"}]', None),
    (b'[{"puuid":null}]', None),
    (b'[{"puuid":"a"},{"x":1}]', None),
    (b'["my puuid"]', "first_record_key"),
    (b'[{"puuid":NaN}]', "valid_json"),
    (b'[{"puuid":"\xff"}]', "valid_json"),
    ('[{"puuid":"소환사"}]'.encode(), None),
    (b'[{"puuid":"a","puuid":"b"}]', None),
]


def test_strict_json_matches_python(spark):
    texts = ['{"a":1}', '{"a":1} x', "{'a':1}", '{"a":NaN}', "[1,2]]", "  [1] \n", "", "[", '{"a":01}',
             '{"a":1}]', '{"a": 1}, 5]', "null", '"x"', "1", "[1,]", "true", "tru", '{"a":[1,{"b":null}]}',
             '{"a":"\\u00e9"}', "[]", "{}", "-0", "1e400", "[1 2]", '{"a" 1}', "﻿[]", '{"a":1,"a":2}',
             '{"a":"\t"}', '{"a":1}//c', "/*c*/1", "{a:1}", '{"a":Infinity}', '{"a":"\\q"}', '{"a":.5}', '{"a":+1}',
             "[1,,2]", '{"a":1,}', " ", "0x10"]

    def python_valid(t):
        try:
            json.loads(t, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
            return True
        except ValueError:
            return False

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ok for r in df.select("t", is_strict_json("t").alias("ok")).collect()}
    assert got == {t: python_valid(t) for t in texts}
    assert spark.range(1).select(is_strict_json(F.lit(None).cast("string")).alias("v")).first().v is False


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_gate_failure_summary_matches_plain_python(spark, sf):
    root = data_root(sf)
    manifest, files = _landed(root)
    want = {}
    for m in manifest:
        length, records, failed = judge(m["layout"], files.get(m["path"]))
        docs, size, recs = want.get((m["platform"], failed), (0, 0, 0))
        want[(m["platform"], failed)] = (docs + 1, size + (length or 0), recs + (records or 0))
    got = {(r.platform, r.failed_check): (r.documents, r.bytes, r.records)
           for r in jobs.gate_failure_summary(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("layout", ["lines", "array"])
def test_write_snapshots_round_trip(spark, tmp_path, layout):
    root = data_root("odd")
    original = spark.read.parquet(f"{root}/player_snapshots.parquet")
    back = jobs.write_snapshots(spark, root, layout=layout)
    assert sorted(spark_rows(back), key=repr) == sorted(spark_rows(original.select(*back.columns)), key=repr)
