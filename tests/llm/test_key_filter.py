"""Joins that move only the rows that may match a key."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.llm.key_filter import drop_keys, split_by_keys


def test_rows_with_a_key_are_dropped_and_few_others_are_moved(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), F.lit("text").alias("text"))
    keys = rows.where("k % 10 = 3").select("k")
    possible, others = split_by_keys(rows, keys)
    assert possible.where("k % 10 = 3").count() == 2_000
    assert possible.count() < 3_000 and possible.count() + others.count() == 20_000
    left = drop_keys(rows, keys)
    assert left.count() == 18_000 and left.where("k % 10 = 3").isEmpty() and left.where("k IS NULL").count() == 1


def test_no_keys_drop_nothing(spark):
    rows = spark.range(10)
    assert drop_keys(rows, rows.where("id < 0")).count() == 10
