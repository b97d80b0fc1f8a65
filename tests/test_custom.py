"""Caller-function jobs against the same functions applied in plain Python."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq

from tessera.operators.udfs import flat_map
from tessera.plans import custom


def test_flat_map_matches_plain_python(spark, data_root):
    folder = os.path.join(data_root, "odd")
    split = custom.sentences(5)
    want = Counter()
    for row in pq.read_table(os.path.join(folder, "documents.parquet"), columns=["doc_id", "text"]).to_pylist():
        for out in split(row):
            want[tuple(out.values())] += 1
    got = Counter(tuple(r) for r in custom.udtf_flat_map(spark, folder).collect())
    assert got == want


def test_map_and_predicate(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = custom.udf_map(spark, folder).collect()
    assert all(r.quantity is not None and r.quantity > 0 for r in rows)
    labels = {"single": lambda q: q == 1, "few": lambda q: 1 < q < 5, "bulk": lambda q: q >= 5}
    assert all(labels[r.size_label](r.quantity) for r in rows)


def test_flat_map_passes_rows_on_before_the_function_ends(spark):
    def numbers(row):
        yield from ({"n": n} for n in range(5_000))
        raise ValueError("all rows of this one were asked for")

    assert [r.n for r in flat_map(spark.range(1), numbers, "n int").take(3)] == [0, 1, 2]
