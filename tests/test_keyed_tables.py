"""Keyed tables: updates are published whole or not at all, and replays change nothing."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sinks import tables
from tessera.sinks.tables import read_upserted, upsert_by_key

SCHEMA = "k string, d date, n bigint"
DAY = dt.date(2026, 1, 1)


def total(rows: DataFrame) -> DataFrame:
    return rows.groupBy("k", "d").agg(F.sum("n").alias("n"))


def add(spark, target, rows, batch_id):
    upsert_by_key(spark.createDataFrame(rows, SCHEMA), target, ["k"], F.col("d"), total, ("stream", batch_id))


def stored(spark, target):
    return sorted((r.k, r.n) for r in read_upserted(spark, target).collect())


def test_a_replayed_batch_is_added_once(spark, tmp_path):
    target = str(tmp_path / "t")
    add(spark, target, [("a", DAY, 1), ("b", None, 1)], 0)
    for _ in range(2):
        add(spark, target, [("a", DAY, 2)], 1)
    assert stored(spark, target) == [("a", 3), ("b", 1)]


def test_a_stop_before_publishing_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "t")
    add(spark, target, [("a", DAY, 1), ("b", DAY, 1)], 0)

    def stop(*_):
        raise RuntimeError("stopped before the manifest is written")

    with monkeypatch.context() as broken:
        broken.setattr(tables, "_publish", stop)
        with pytest.raises(RuntimeError):
            add(spark, target, [("a", DAY, 5)], 1)
    assert stored(spark, target) == [("a", 1), ("b", 1)]
    add(spark, target, [("a", DAY, 5)], 1)
    assert stored(spark, target) == [("a", 6), ("b", 1)]


def test_a_read_error_stops_the_update(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "t")
    add(spark, target, [("a", DAY, 1), ("b", DAY, 1)], 0)

    def fail(*_):
        raise OSError("the store does not answer")

    with monkeypatch.context() as broken:
        broken.setattr(tables, "_live_rows", fail)
        with pytest.raises(OSError):
            add(spark, target, [("a", DAY, 5)], 1)
    assert stored(spark, target) == [("a", 1), ("b", 1)]


# Made up for the test: order events as a producer would write them.
def event(offset: int, event_id: str, seconds: int) -> tuple:
    value = json.dumps({"event_id": event_id, "event_type": "order_placed", "store_number": 7, "ts": str(seconds)})
    return ("store-orders", 0, offset, None, bytearray(value.encode()), dt.datetime(2026, 1, 1))


def test_appended_parts_are_combined_and_merged_now_and_then(spark, tmp_path):
    target = str(tmp_path / "t")
    first = [("a", DAY, 1), ("b", DAY, 1), ("c", None, 1)]
    for number in range(2 * tables.MERGED_VERSIONS):
        rows = spark.createDataFrame(first if number == 0 else [("a", DAY, 1)], SCHEMA)
        for _ in range(2):
            tables.append_partial(rows, target, F.col("d"), total, ("stream", number))
    found = {r.k: r.n for r in tables.read_combined(spark, target, total).collect()}
    assert found == {"a": 2 * tables.MERGED_VERSIONS, "b": 1, "c": 1}
    manifest = spark.read.parquet(f"{target}/manifest")
    assert manifest.where("replaces").count() == 1
    assert read_upserted(spark, target).count() < 2 * tables.MERGED_VERSIONS
