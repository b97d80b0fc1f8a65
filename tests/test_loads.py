"""Loads of declared files: field lists, error budgets, JSON documents and time zones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions.dates import convert_wall_time
from tessera.operators.cleaning import as_struct
from tessera.operators.ordering import global_ranks
from tessera.session import unique_name

FIELDS = """[
  {"name": "id", "type": "INTEGER", "mode": "REQUIRED"},
  {"name": "paid", "type": "NUMERIC"},
  {"name": "tags", "type": "STRING", "mode": "REPEATED"},
  {"name": "place", "type": "RECORD", "fields": [{"name": "city", "type": "STRING"}]}
]"""


def test_field_list_gives_the_schema():
    schema = as_struct(FIELDS)
    assert schema.simpleString() == "struct<id:bigint,paid:decimal(38,9),tags:array<string>,place:struct<city:string>>"
    assert [f.nullable for f in schema.fields] == [False, True, True, True]


def test_wall_time_between_two_zones(spark):
    rows = spark.createDataFrame([("2026-07-01 12:00:00",), ("no time",), (None,)], "t string")
    got = [r[0] for r in rows.select(convert_wall_time(F.col("t"), "America/Toronto", "Asia/Tokyo")).collect()]
    assert got == [dt.datetime(2026, 7, 2, 1), None, None]


def test_ranks_with_one_very_common_value(spark):
    values = [5.0] * 300 + [9.0, 7.0, 7.0, 1.0, None]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    ranked = global_ranks(rows, "v", descending=True, slices=3)
    got = {r.v: (r.rank, r["count"]) for r in ranked.groupBy("v", "rank").count().collect()}
    assert got == {9.0: (1, 1), 7.0: (2, 2), 5.0: (4, 300), 1.0: (304, 1), None: (305, 1)}
