"""Operators and column functions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.functions.dates import (
    day_spine,
    epoch_seconds_floor,
    epoch_text_to_timestamp,
    parse_instant,
    whole_days_between,
)
from tessera.functions.text import tokens
from tessera.operators import documents as docs
from tessera.operators.cleaning import band_by_threshold, coerce_to_schema, conform_columns, nan_to_null
from tessera.operators.joins import fiscal_days
from tessera.operators.logs import alert_digest, is_suppressed, job_name, run_summary
from tessera.operators.ordering import assign_surrogate_keys, global_positions
from tessera.plans.documents import count_words
from tessera.plans.serials import pool_estimates
from tessera.sinks.tables import replace_partition, upsert_by_key, read_upserted

UTC = dt.timezone.utc


def one(spark, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl)


def test_tokens_keep_case_and_straight_apostrophes(spark):
    text = "It’s the dog's ball; 42 café_1 -- The"
    got = one(spark, text).select(tokens(F.col("v"))).first()[0]
    assert got == ["It", "s", "the", "dog's", "ball", "42", "café_1", "The"]
    assert one(spark, None).select(tokens(F.col("v"))).first()[0] == []


def test_word_count_does_not_depend_on_line_split(spark):
    text = "a b a\nc a’b\n\n  b"
    whole = {r["word"]: r["count"] for r in count_words(one(spark, text, "value string")).collect()}
    lines = spark.createDataFrame([(w,) for w in text.split()], "value string")
    assert whole == {r["word"]: r["count"] for r in count_words(lines).collect()} == {"a": 3, "b": 3, "c": 1}


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1767520491035", dt.datetime(2026, 1, 4, 9, 54, 51, 35000)),
        ("1776747764", dt.datetime(2026, 4, 21, 5, 2, 44)),
        ("", None),
        ("17675204910", None),
        ("12a4567890", None),
        (None, None),
    ],
)
def test_epoch_text(spark, text, expected):
    assert one(spark, text).select(epoch_text_to_timestamp(F.col("v"))).first()[0] == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2026-02-18T08:56:45.234094Z", dt.datetime(2026, 2, 18, 8, 56, 45, 234094)),
        ("2026-02-18 08:56:45", dt.datetime(2026, 2, 18, 8, 56, 45)),
        ("2026-02-18", dt.datetime(2026, 2, 18)),
        ("2026-02-18T08:56:45+02:00", dt.datetime(2026, 2, 18, 6, 56, 45)),
        ("2026-02-18T08:56:45.5-0130", dt.datetime(2026, 2, 18, 10, 26, 45, 500000)),
        ("2026-02-30", None),
        ("yesterday", None),
        (None, None),
    ],
)
def test_parse_instant(spark, text, expected):
    assert one(spark, text).select(parse_instant(F.col("v"))).first()[0] == expected


def test_epoch_seconds_round_toward_the_past(spark):
    got = one(spark, "1969-12-31T23:59:59.5Z").select(epoch_seconds_floor(parse_instant(F.col("v")))).first()[0]
    assert got == -1


def test_whole_days_and_spines(spark):
    rows = [
        (dt.datetime(2026, 1, 1, 0, 0), dt.datetime(2026, 1, 2, 23, 0)),
        (dt.datetime(2026, 1, 1, 23, 0), dt.datetime(2026, 1, 2, 1, 0)),
        (dt.datetime(2026, 1, 5, 0, 0), dt.datetime(2026, 1, 5, 0, 0)),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    days = [r[0] for r in df.select(whole_days_between(F.col("a"), F.col("b"))).collect()]
    assert days == [1, 0, 0]
    spines = df.select(day_spine(F.to_date("a"), F.to_date("b")).alias("s"), day_spine(F.to_date("b"), F.to_date("a")).alias("r")).collect()
    assert [len(r.s) for r in spines] == [2, 2, 1]
    assert [len(r.r) for r in spines] == [0, 0, 1]


def test_fiscal_days_overlap_and_gap(spark):
    weeks = spark.createDataFrame(
        [
            ("2026-01-05", "2026-01-11", 2026, 2, 1, 1),
            ("2026-01-08T00:00:00.000Z", "2026-01-14T23:59:59.999Z", 2026, 3, 1, 1),
            ("2025-12-29", "2026-01-04", 2026, 1, 1, 1),
            ("2026-01-19", "2026-01-25", 2026, 4, 1, 1),
        ],
        "weekStart string, weekEnd string, year int, week int, quarter int, period int",
    )
    got = {r.business_date: r.fiscal_week for r in fiscal_days(weeks).collect()}
    assert got[dt.date(2026, 1, 8)] == 2
    assert got[dt.date(2026, 1, 12)] == 3
    assert dt.date(2026, 1, 16) not in got
    assert got[dt.date(2026, 1, 4)] == 1


@pytest.mark.parametrize("slices", [1, 3, 7])
def test_global_positions_do_not_depend_on_slices(spark, slices):
    values = [5.0, 3.0, 5.0, None, 1.0, 3.0, 9.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    ranked = {r.id: r.rank for r in global_positions(df, [F.col("v").desc_nulls_last()], ties="rank", slices=slices).collect()}
    assert ranked == {6: 1, 0: 2, 2: 2, 1: 4, 5: 4, 4: 6, 3: 7}
    numbered = global_positions(df, [F.col("v").desc_nulls_last(), F.col("id")], slices=slices).orderBy("rank").collect()
    assert [r.id for r in numbered] == [6, 0, 2, 1, 5, 4, 3]


def test_surrogate_keys_are_consecutive_after_the_maximum(spark):
    titles = spark.createDataFrame([("b",), ("a",), ("b",), ("Z",), ("é",)], "title string").repartition(3)
    got = sorted((r.id, r.title) for r in assign_surrogate_keys(titles, "title", 41).collect())
    assert got == [(42, "Z"), (43, "a"), (44, "b"), (45, "é")]


def test_conform_and_coerce(spark):
    df = spark.createDataFrame([(" 12.0 ", " x ", "2026-01-01 10:00:00.987654", "extra")], "n string, s string, t string, e string")
    declared = "s string, n bigint, t timestamp_ntz, missing int"
    row = coerce_to_schema(df, declared, whole_seconds=True).first()
    assert tuple(row) == ("x", 12, dt.datetime(2026, 1, 1, 10, 0, 0), None)
    bad = spark.createDataFrame([("12.5", "abc")], "n string, s string")
    assert coerce_to_schema(bad, "n bigint").first()[0] is None
    kept = conform_columns(df, "e string, missing int", match=False)
    assert kept.columns == ["e", "missing", "n", "s", "t"]
    assert conform_columns(df, "e string, missing int", match=True).columns == ["e", "missing"]


def test_nan_and_bands(spark):
    df = spark.createDataFrame([(float("nan"), "a"), (20.0, "b"), (20.01, "c"), (None, "d")], "x double, k string")
    cleaned = nan_to_null(df).withColumn("band", band_by_threshold(F.col("x"))).collect()
    assert [(r.x, r.band) for r in cleaned] == [(None, None), (20.0, "below"), (20.01, "over"), (None, None)]


def test_document_updates(spark):
    coll = spark.createDataFrame(
        [(3, "c", ("A", -1.0, 1)), (1, "a", ("B", -5.0, 2)), (2, None, ("A", None, 3)), (4, "d", ("B", 2.0, 4))],
        "_id bigint, name string, account struct<segment:string,balance:double,nation:int>",
    )
    neg = F.col("account.balance") < 0
    update = {"account.flag": F.lit("negative")}
    once = docs.update_many(coll, neg, update, ["name"])
    twice = docs.update_many(once, neg, update, ["name"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    flagged = {r._id: (r.name, r.account.flag) for r in once.collect()}
    assert flagged == {1: (None, "negative"), 2: (None, None), 3: (None, "negative"), 4: ("d", None)}
    single = {r._id: r.account.flag for r in docs.update_one(coll, neg, update, ["name"]).collect()}
    assert single == {1: "negative", 2: None, 3: None, 4: None}
    unchanged = docs.update_one(coll, F.col("_id") > 100, update)
    assert sorted(map(tuple, unchanged.collect())) == sorted(map(tuple, coll.collect()))
    incoming = spark.createDataFrame([(4, "dup", (1.0, 9)), (7, "new", (2.0, 9))], "_id bigint, name string, account struct<balance:double,nation:int>")
    merged, rejected = docs.insert_many(coll, incoming)
    assert [r._id for r in rejected.collect()] == [4]
    assert {r._id: r.account.segment for r in merged.collect()}[7] is None
    found = docs.find(coll, F.lit(True), ["_id", "account.balance"], sort=[("account.balance", False), ("_id", True)], limit=2)
    assert [(r._id, r.rank) for r in found.orderBy("rank").collect()] == [(4, 1), (3, 2)]


# Log lines below are made up for the test.
LOG = [
    ("logs/load_orders_20260101-000001.log", 1, "2026-01-01 10:00:00 [INFO] : <main.run> : job started"),
    ("logs/load_orders_20260101-000001.log", 2, "2026-01-01 10:00:05 [INFO] : <main.run> : ERROR_BUDGET=3 accepted"),
    ("logs/load_orders_20260101-000001.log", 3, "2026-01-01 10:01:00 [ERROR] : <main.load> : load failed"),
    ("logs/load_orders_20260101-000001.log", 4, "Traceback (most recent call last):"),
    ("logs/load_orders_20260101-000001.log", 5, "  File \"main.py\", line 3, in run ERROR"),
    ("logs/load_orders_20260101-000001.log", 6, ""),
    ("logs/quiet_20260101-000002.log", 1, "2026-01-01 11:00:00 [DEBUG] : <main.run> : an error in lower case"),
    ("logs/warn_only_20260101-000003.log", 1, "2026-01-01 12:00:00 [WARNING] : <main.run> : schema drift"),
    ("logs/noprefix.log", 1, "free text"),
]


def test_alert_digest_and_rules(spark):
    lines = spark.createDataFrame(LOG, "log_file string, line_number bigint, line string")
    digest = {r.log_file: r for r in alert_digest(lines, ["ERROR_BUDGET,accepted", ",", ""]).collect()}
    assert set(digest) == {"logs/load_orders_20260101-000001.log", "logs/warn_only_20260101-000003.log"}
    load = digest["logs/load_orders_20260101-000001.log"]
    assert load.job == "load_orders" and load.n_lines == 2
    assert load.message == "*`[load_orders]`*\n>" + LOG[2][2] + "\n>" + LOG[4][2]
    no_rules = {r.log_file: r.n_lines for r in alert_digest(lines, []).collect()}
    assert no_rules["logs/load_orders_20260101-000001.log"] == 3
    rule = one(spark, "a,b,c").select(is_suppressed(F.col("v"), ["a,c", "zz"])).first()[0]
    assert rule is True
    names = spark.createDataFrame([("logs/a_b_c.log",), ("x/nounderscore.log",)], "f string").select(job_name(F.col("f"))).collect()
    assert [r[0] for r in names] == ["a_b", "nounderscore.log"]


def test_run_summary_levels_come_from_the_prefix(spark):
    lines = spark.createDataFrame(LOG, "log_file string, line_number bigint, line string")
    got = {r.log_file: r for r in run_summary(lines).collect()}
    load = got["logs/load_orders_20260101-000001.log"]
    assert (load.lines, load.info_lines, load.error_lines, load.duration_seconds, load.status) == (6, 2, 1, 60, "failed")
    assert got["logs/quiet_20260101-000002.log"].status == "ok"
    assert got["logs/warn_only_20260101-000003.log"].status == "warning"
    assert got["logs/noprefix.log"].started is None and got["logs/noprefix.log"].status == "ok"


def test_pool_estimates_example(spark):
    rows = [("1", s) for s in (189, 257, 117, 213, 532)] + [("2", s) for s in (189, 300, 469, 100, 50)]
    rows += [("3", s) for s in (421, 10, 20, 30, 40)] + [(None, 999)]
    got = {r.pool: r for r in pool_estimates(spark.createDataFrame(rows, "s string, v bigint"), "s", "v").collect()}
    assert {p: round(r.estimate, 4) for p, r in got.items()} == {
        "1": 637.4, "2": 561.8, "3": 504.2, "1+2": 584.2, "2+3": 514.9, "1+3": 584.2, "1+2+3": 566.4667,
    }
    assert round(got["1"].mean_estimate, 4) == 564.7381 and round(got["1"].median_estimate, 4) == 566.4667


def test_replace_partition_leaves_other_dates(spark, tmp_path):
    schema = "id bigint, d date"
    name, location = "replace_partition_check", str(tmp_path / "t")
    day1, day2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    replace_partition(spark.createDataFrame([(1, day1), (2, day1)], schema), name, location, "d", "2026-01-01")
    replace_partition(spark.createDataFrame([(3, day2)], schema), name, location, "d", "2026-01-02")
    replace_partition(spark.createDataFrame([(4, day1)], schema), name, location, "d", "2026-01-01")
    replace_partition(spark.createDataFrame([(4, day1)], schema), name, location, "d", "2026-01-01")
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(3, day2), (4, day1)]
    replace_partition(spark.createDataFrame([], schema), name, location, "d", "2026-01-02")
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(4, day1)]


def test_upsert_replays_and_null_partitions(spark, tmp_path):
    target = str(tmp_path / "u")
    schema = "k string, d date, n bigint"
    first = spark.createDataFrame([("a", dt.date(2026, 1, 1), 1), ("b", None, 1)], schema)
    upsert_by_key(first, target, ["k"], partition=F.col("d"))
    update = spark.createDataFrame([("a", dt.date(2026, 1, 1), 2), ("c", None, 5)], schema)
    upsert_by_key(update, target, ["k"], partition=F.col("d"))
    upsert_by_key(update, target, ["k"], partition=F.col("d"))
    got = sorted((r.k, r.n) for r in read_upserted(spark, target).collect())
    assert got == [("a", 2), ("b", 1), ("c", 5)]


def test_csv_quoting_and_export_round_trip(spark, tmp_path):
    from tessera.sinks import files

    rows = [(1, "plain", 5), (2, 'semi;colon "q"', None), (3, None, 7), (4, "line\nbreak", 1)]
    df = spark.createDataFrame(rows, "mid bigint, title string, price int")
    out = str(tmp_path / "csv")
    files.write_delimited(df, out, sep=";")
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in sorted(os.listdir(out)) if f.endswith(".csv"))
    assert "1;plain;5\n" in text and '2;"semi;colon ""q""";\n' in text and "3;;7\n" in text
    stamps = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 1, 1, 2, 3, 456789)), (2, None)], "id bigint, ts timestamp_ntz"
    )
    export = str(tmp_path / "gz")
    files.export_table(stamps, export)
    assert any(f.endswith(".csv.gz") for f in os.listdir(export))
    back = files.read_delimited(spark, export, "id bigint, ts timestamp_ntz")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, stamps.collect()))


def test_fanout_revenue_and_strict_calendar(spark, data_root, tmp_path):
    from tessera.operators.joins import CalendarGap, fiscal_calendar_range
    from tessera.plans import movies

    folder = str(tmp_path)
    # Made-up rental rows: price 10, ratings 4 and 2, quantities 1 and 3.
    spark.createDataFrame([(1, "Film", 10)], "mid bigint, title string, price int").selectExpr(
        "mid", "title", "CAST(price AS DECIMAL(2,0)) AS price"
    ).write.parquet(f"{folder}/movies.parquet")
    spark.createDataFrame([(1, "good", 4, 1, 7), (2, "meh", 2, 1, 8)], "review_id bigint, review string, rating int, mid bigint, member_id bigint").write.parquet(f"{folder}/reviews.parquet")
    spark.createDataFrame([(1, 7, None, 1), (1, 8, None, 3)], "mid bigint, member_id bigint, create_ts timestamp_ntz, quantity int").write.parquet(f"{folder}/movie_guests.parquet")
    true_view = movies.rating_revenue_view(spark, folder).first()
    literal = movies.rating_revenue_view(spark, folder, view="v_literal", fanout=True).first()
    assert (true_view.avg_rating, int(true_view.revenue), int(literal.revenue)) == (3.0, 40, 80)
    weeks = spark.createDataFrame(
        [("2026-01-05", "2026-01-11", 2026, 2, 1, 1), ("2026-01-19", "2026-01-25", 2026, 4, 1, 1)],
        "weekStart string, weekEnd string, year int, week int, quarter int, period int",
    )
    assert fiscal_calendar_range(weeks, dt.date(2026, 1, 6), dt.date(2026, 1, 9), strict=True).count() == 4
    assert fiscal_calendar_range(weeks, dt.date(2026, 1, 10), dt.date(2026, 1, 5)).count() == 0
    with pytest.raises(CalendarGap):
        fiscal_calendar_range(weeks, dt.date(2026, 1, 10), dt.date(2026, 1, 20), strict=True)


def test_whole_message_suppression(spark):
    lines = spark.createDataFrame(LOG, "log_file string, line_number bigint, line string")
    per_line = {r.log_file for r in alert_digest(lines, ["load failed"]).collect()}
    whole = {r.log_file for r in alert_digest(lines, ["load failed"], whole_message=True).collect()}
    assert "logs/load_orders_20260101-000001.log" in per_line
    assert "logs/load_orders_20260101-000001.log" not in whole


def test_global_rank_matches_brute_force_on_random_rows(spark):
    import random

    rng = random.Random(11)
    rows = [(i, rng.choice([None, *range(20)])) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, v int")
    got = {r.id: r.rank for r in global_positions(df, [F.col("v").desc_nulls_last()], ties="rank", slices=6).collect()}
    def key(v):
        return (v is None, -(v or 0))
    for i, v in rows:
        assert got[i] == 1 + sum(1 for _, w in rows if key(w) < key(v))
    numbered = global_positions(df, [F.col("v").asc_nulls_first(), F.col("id")], slices=5).collect()
    order = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0]))
    assert sorted((r.rank, r.id) for r in numbered) == [(n + 1, r[0]) for n, r in enumerate(order)]


def test_scaling_rounds_once(spark):
    from tessera.operators.cleaning import scale_round

    amounts = {1_004_999.6: 1.0, 1_005_000.0: 1.01, -1_005_000.0: -1.01, 4_999.99: 0.0, None: None}
    rows = spark.createDataFrame([(a,) for a in amounts], "a double")
    assert {r.a: r.s for r in rows.select("a", scale_round(F.col("a")).alias("s")).collect()} == amounts
