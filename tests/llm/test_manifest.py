"""Merkle manifests against trees that are built level by level."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest


def levels(leaves: list[str]) -> list[list[str]]:
    found = [leaves]
    while len(found[-1]) > 1:
        last = found[-1]
        found.append([manifest.digest(last[i : i + 3]) for i in range(0, len(last), 3)])
    return found


@pytest.mark.parametrize("count", [1, 2, 3, 4, 9, 10, 28, 100, 2187])
def test_every_node_is_at_its_address(count):
    leaves = [manifest.digest([str(n)]) for n in range(count)]
    tree = levels(leaves)
    height = manifest.height(count, count)
    log = manifest.append_log(leaves, height)
    assert (len(tree), len(log)) == (height + 1, sum(map(len, tree)))
    for level, nodes in enumerate(tree):
        assert [log[manifest.address(level, n, count)] for n in range(len(nodes))] == nodes


def test_record_digest_tells_null_empty_and_shifted_values_apart(spark):
    rows = [("a", "bc"), ("ab", "c"), (None, "abc"), ("", "abc"), ("-", "abc"), ("é", "x")]
    found = spark.createDataFrame(rows, "a string, b string").select(manifest.record_digest("a", "b")).collect()
    assert len({r[0] for r in found}) == len(rows)
    assert found[-1][0] == sha256("2:é1:x".encode()).hexdigest()


def test_proofs_lead_to_the_root_and_a_changed_row_does_not(spark):
    # Made-up rows: one group of several blocks, a null group and key, and repeated rows.
    keys = [("hot", n) for n in range(2 * manifest.BLOCK + 1)] + [("cold", 1), (None, 2), (None, None), (None, 2), ("é", 3)]
    rows = spark.createDataFrame(keys, "source string, doc_id long").withColumn(
        "leaf", manifest.record_digest("source", "doc_id")
    )
    built = manifest.build(rows.withColumn("size", F.lit("x")), "source", ["doc_id"], "leaf", ["source", "doc_id"])
    groups = {}
    for row in sorted(rows.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.leaf)):
        groups.setdefault(row.source, []).append(row.leaf)
    order = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    assert built.root == levels([levels(groups[name])[-1][0] for name in order])[-1][0]
    found = built.proofs().select(
        "item.*",
        "group_root",
        manifest.folded_root(F.col("node"), F.col("proof")).alias("folded"),
        manifest.folded_root(F.sha2(F.lit("changed"), 256), F.col("proof")).alias("changed"),
    )
    got = found.collect()
    assert sorted(map(str, ((r.source, r.doc_id) for r in got))) == sorted(map(str, keys))
    assert all(r.folded == built.root != r.changed for r in got)
    assert all(r.group_root == levels(groups[r.source])[-1][0] for r in got)


def test_a_manifest_of_no_rows_has_no_root(spark):
    rows = spark.createDataFrame([], "source string, doc_id long, leaf string")
    built = manifest.build(rows, "source", ["doc_id"], "leaf", ["doc_id"])
    assert built.root is None and built.proofs().count() == 0
