"""The dataset manifest against a plain tree over the same documents."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ladderlake.llm.merkle_manifest import build_manifest, fold, leaf_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, at int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def top_of(nodes):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 4, "": 3, "é": 28, "b": 2}, {"hot": 700, "b": 243, "c": 244, "d": 1}])
def test_roots_and_proofs(spark, sizes):
    # Made-up documents, some without text or language; the ids of a source are spread over the others'.
    rows = [
        (1000 * i + s, source, None if i % 3 else "en", i, None if i % 5 == 4 else f"é{i}\n" * (i % 4), "x", 1)
        for s, (source, n) in enumerate(sizes.items()) for i in range(n)
    ]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    sources = {}
    for row in sorted(rows):
        sources.setdefault(row[1], []).append(leaf_of(row))
    subroots = {source: top_of(leaves) for source, leaves in sources.items()}
    root = top_of([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])
    changed = documents.withColumn("received", leaf_digest(text=F.concat("text", F.lit("!"))))
    manifest = build_manifest(changed, "received", "at").withColumn("folded", fold(F.col("leaf"), F.col("proof")))
    found = manifest.withColumn("other", fold(F.col("received"), F.col("proof"))).collect()
    by_id = {row[0]: row for row in rows}
    assert sorted(r.doc_id for r in found) == sorted(by_id)
    for r in found:
        document = by_id[r.doc_id]
        assert (r.leaf, r.subroot, r.root, r.folded, r.at) == (leaf_of(document), subroots[document[1]], root, root, 1)
        assert (r.other == root) == (document[4] is None)


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = [(1, "a", None, None, "x", "", 0)] * 2 + [(1, "a", None, None, "y", "", 0)]
    found = build_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 3 and {r.root for r in found} == {top_of(sorted(leaf_of(row) for row in rows))}


def test_no_documents(spark):
    assert build_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
