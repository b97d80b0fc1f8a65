"""Order-drop parsing and the jobs built on it, on rows built here and on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions.csvline import split_csv_line
from tessera.plans import orders
from tessera.sources.order_feed import ORDER_COLUMNS, order_fields

HEADER = ",".join(ORDER_COLUMNS)
ALT_HEADER = "order_id,order_date,brand,customer_id,channel_id,ORDER_SUBTOTAL_BEFORE_DDDCT"


def feed(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_number bigint, line string")


@pytest.mark.parametrize(
    "line, fields",
    [
        ('a,b,c', ["a", "b", "c"]),
        ('"Tallow Street, Ltd.",1,2', ["Tallow Street, Ltd.", "1", "2"]),
        ('"The ""Quill"" Bakery",1', ['The "Quill" Bakery', "1"]),
        (' "Harbor Noodle",5', ["Harbor Noodle", "5"]),
        ('a,,b,', ["a", "", "b", ""]),
        ('a,"b"c,d', ["a", "bc", "d"]),
        ('"abc,def', ["abc,def"]),
        (' x ,y', ["x ", "y"]),
        (',x', ["", "x"]),
        (',,', ["", "", ""]),
        (',"b"', ["", "b"]),
        ('"a",', ["a", ""]),
    ],
)
def test_split_csv_line(spark, line, fields):
    got = spark.createDataFrame([(line,)], "line string").select(split_csv_line(F.col("line"))).first()[0]
    assert got == fields


def test_header_order_applies_per_file(spark):
    rows = [
        ("a.csv", 1, HEADER),
        ("a.csv", 2, "Kestrel,10,100,2026-01-01,1,5.00"),
        ("b.csv", 1, ALT_HEADER),
        ("b.csv", 2, "200,2026-01-02,Quill,20,2,7.50"),
        ("c.csv", 1, "Maple,30,300,2026-01-03,3,9.25"),
        ("c.csv", 2, ""),
    ]
    got = {
        (r.file_path, r.line_number): r
        for r in order_fields(feed(spark, rows)).collect()
    }
    assert got[("a.csv", 1)].is_header and got[("b.csv", 1)].is_header
    assert got[("b.csv", 2)].brand == "Quill" and got[("b.csv", 2)].customer_id == "20"
    assert got[("c.csv", 1)].brand == "Maple" and got[("c.csv", 1)].order_id == "300"
    assert got[("c.csv", 2)].is_blank and got[("c.csv", 2)].n_fields == 0


def test_taxed_cost_means_counts_repeats_and_refunds(spark, tmp_path):
    rows = [
        ("f.csv", 1, HEADER),
        ("f.csv", 2, "A,1,10,2026-01-01,1,10.00"),
        ("f.csv", 3, "A,1,10,2026-01-01,1,10.00"),
        ("f.csv", 4, "A,1,11,2026-01-01,1,-5.00"),
        ("f.csv", 5, "A,N/A,12,2026-01-01,1,3.00"),
        ("f.csv", 6, "A,2,13,2026-01-01,1,"),
        ("f.csv", 7, "A,2,13,2026-01-01,1,4.00,EXTRA"),
        ("f.csv", 8, "A,2,14,01/01/2026,1,8.00"),
    ]
    path = str(tmp_path / "order_feed.parquet")
    feed(spark, rows).write.parquet(path)
    got = {r.customer_id: r for r in orders.taxed_cost_means(spark, str(tmp_path)).collect()}
    assert set(got) == {1, 2}
    assert got[1].mean_cost == pytest.approx(5.0)
    assert got[1].mean_total == pytest.approx(5.0 * 1.13)
    assert got[2].mean_cost == pytest.approx(8.0)


def test_split_matches_the_standard_csv_reader_on_random_lines(spark):
    import csv
    import random

    rng = random.Random(7)
    alphabet = ['a', 'b', ',', '"', ' ', 'é', '1']
    lines = {"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 14))) for _ in range(3000)}
    df = spark.createDataFrame([(line,) for line in sorted(lines)], "line string")
    got = {r.line: r.f for r in df.select("line", split_csv_line(F.col("line")).alias("f")).collect()}
    for line in lines:
        assert got[line] == next(csv.reader([line], skipinitialspace=True)), line
