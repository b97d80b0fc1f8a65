"""Jobs over the dropped order CSV lines (``order_feed``).

Every job parses the lines header-aware (see ``tessera.sources.order_feed``) and then
aggregates, labels or loads the rows.  The parse is codegen'd JVM expressions; the only
shuffles are the per-file header join and the job's own aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregates import mean_by_key
from tessera.operators.cleaning import DEFAULT_TAX_RATE, add_tax
from tessera.operators.joins import attach_fiscal
from tessera.plans.loads import load_within_budget
from tessera.session import scalar, unique_name, use_utc, work_dir
from tessera.sinks.tables import read_upserted, replace_partition, upsert_and_move, write_table
from tessera.sources.order_feed import SUBTOTAL, ascii_text, is_data_line, is_valid_order, may_be_header, parsed_orders
from tessera.sources.tables import read_table


def taxed_cost_means(spark: SparkSession, tables_dir: str, rate: float = DEFAULT_TAX_RATE) -> DataFrame:
    """Per customer, the mean order subtotal and the mean subtotal with tax.

    A line counts when it has six fields, an integer customer id and a decimal subtotal;
    repeated lines and refunds (negative subtotals) count each time.
    """
    use_utc(spark)
    rows = parsed_orders(read_table(spark, tables_dir, "order_feed")).filter(
        is_data_line()
        & (F.col("n_fields") == 6)
        & F.col("customer_id_int").isNotNull()
        & F.col("subtotal").isNotNull()
    )
    taxed = add_tax(rows, "subtotal", "total", rate)
    return mean_by_key(
        taxed.withColumnRenamed("customer_id_int", "cust"),
        ["cust"],
        {"mean_cost": F.col("subtotal"), "mean_total": F.col("total")},
    ).select(F.col("cust").alias("customer_id"), "mean_cost", "mean_total")




def _trimmed(c: str):
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_orders(read_table(spark, tables_dir, "order_feed"))


def valid_orders(parsed: DataFrame, trim_brand: bool = True) -> DataFrame:
    """Valid order lines as typed rows under the declared six-column schema."""
    brand = _trimmed("brand") if trim_brand else F.col("brand")
    return parsed.filter(is_valid_order()).select(
        brand.alias("brand"),
        F.col("customer_id_int").alias("customer_id"),
        F.col("order_id_int").alias("order_id"),
        F.col("order_ts").alias("order_date"),
        F.col("channel_id_int").alias("channel_id"),
        F.col("subtotal").alias(SUBTOTAL),
    )


def order_value_segments(spark: SparkSession, tables_dir: str, rate: float = DEFAULT_TAX_RATE, table: str | None = None) -> DataFrame:
    """Every valid order line with its taxed subtotal and a High/Low label against the mean.

    The valid rows are parsed once and staged in the shared work folder; the global mean
    is read from the staged rows and applied as a literal, and the labelled rows are
    appended to ``table`` (created when absent).
    """
    base = work_dir(spark, "order_value_segments")
    valid_orders(_feed(spark, tables_dir), trim_brand=False).write.parquet(f"{base}/valid")
    rows = spark.read.parquet(f"{base}/valid")
    mean = scalar(rows, F.avg(SUBTOTAL))
    labelled = add_tax(rows, SUBTOTAL, "ORDER_SUBTOTAL_AFTER_TAX", rate).withColumn(
        "LTV", F.when(F.col(SUBTOTAL) > F.lit(mean), F.lit("High")).otherwise(F.lit("Low"))
    )
    name = table or unique_name("order_value_segments")
    write_table(labelled, name, f"{base}/table", "append")
    return spark.table(name)


def order_load(
    spark: SparkSession, tables_dir: str, business_date: str = "2026-01-17", table: str | None = None, location: str | None = None
) -> DataFrame:
    """Loads one business date of order lines into a date-partitioned table, replacing
    that date's partition only; returns the partition after the load.

    Non-ASCII characters are removed before parsing, brand is trimmed, and only valid
    lines whose order date is ``business_date`` load.  Reruns give the same table.
    """
    day = dt.date.fromisoformat(business_date)
    feed = read_table(spark, tables_dir, "order_feed")
    # Other lines cannot load; testing for the date first spares them the CSV parsing.
    text = ascii_text(F.col("line"))
    feed = feed.filter(text.contains(business_date) | may_be_header(text))
    rows = valid_orders(parsed_orders(feed, ascii_only=True)).filter(F.to_date(F.col("order_date")) == F.lit(day))
    loaded = rows.select(
        "brand", "customer_id", "order_id", "channel_id", SUBTOTAL, F.to_date("order_date").alias("order_date")
    )
    name = table or unique_name("orders_by_date")
    replace_partition(loaded, name, location or work_dir(spark, "order_load"), "order_date", business_date)
    return spark.table(name).filter(F.col("order_date") == F.lit(day)).select(
        "brand", "customer_id", "order_id", "order_date", "channel_id", SUBTOTAL
    )


# Relative rank accuracy of the quantile sketch: 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def approx_order_subtotal_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per brand: valid lines, and approximate median and 95th percentile of the subtotal."""
    parsed = _feed(spark, tables_dir)
    rows = parsed.filter(is_data_line() & (F.col("n_fields") == 6) & F.col("subtotal").isNotNull())
    q = F.percentile_approx("subtotal", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        rows.groupBy(_trimmed("brand").alias("brand"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("brand", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def load_with_error_budget(
    spark: SparkSession,
    tables_dir: str,
    max_errors: int = 0,
    table: str | None = None,
    raise_on_reject: bool = False,
) -> DataFrame:
    """Loads the valid order lines, or nothing when bad lines exceed ``max_errors``.

    Returns one row of counts and the decision.
    """
    return load_within_budget(
        _feed(spark, tables_dir).filter(is_data_line()),
        is_valid_order(),
        valid_orders,
        table or unique_name("orders_loaded"),
        max_errors,
        raise_on_reject,
    )


def brand_fiscal_week_sales(spark: SparkSession, tables_dir: str, rate: float = DEFAULT_TAX_RATE) -> DataFrame:
    """Orders, subtotal and taxed total per brand and fiscal week; re-sent orders once."""
    rows = valid_orders(_feed(spark, tables_dir)).dropDuplicates()
    weeks = read_table(spark, tables_dir, "fiscal_weeks")
    dated = attach_fiscal(rows, F.to_date("order_date"), weeks, keep=("fiscal_year", "fiscal_week"))
    return dated.groupBy("brand", "fiscal_year", "fiscal_week").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(SUBTOTAL).alias("subtotal"),
        (F.sum(SUBTOTAL) * F.lit(rate)).alias("subtotal_after_tax"),
    )


# Orders for each bucket of the index of a merged order table.
BUCKET_ORDERS = 10_000_000


def _latest(orders: DataFrame) -> DataFrame:
    """One row per order: the values of its last line, and how many lines it has."""
    return orders.groupBy("order_id").agg(F.max_by("line", "sent").alias("line"), F.max("sent").alias("sent"), F.sum("n_lines").alias("n_lines"))


def merge_orders(lines: DataFrame, target: str, buckets: int, batch: tuple[str, int] | None = None) -> None:
    """Merges order lines into the table in the folder ``target``, one current row per order.

    An order has the values of its last valid line: by the drop date in the path, then the
    path, then the line number.  So files can be merged in any order.  The table is partitioned
    by the order's date, and an order whose date changes moves to its new partition.  Invalid
    lines are left out.  ``batch`` names a load that must not be merged twice.
    """
    sent = F.struct(
        F.regexp_extract("file_path", r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).alias("dropped"), "file_path", "line_number"
    )
    valid = parsed_orders(lines).filter(is_valid_order()).select(
        F.col("order_id_int").alias("order_id"),
        F.struct(
            _trimmed("brand").alias("brand"),
            F.col("customer_id_int").alias("customer_id"),
            F.to_date("order_ts").alias("order_date"),
            F.col("channel_id_int").alias("channel_id"),
            F.col("subtotal").alias(SUBTOTAL),
        ).alias("line"),
        sent.alias("sent"),
        F.lit(1).cast("long").alias("n_lines"),
    )
    upsert_and_move(_latest(valid), target, ["order_id"], F.col("line.order_date"), _latest, buckets, batch)


def merged_orders(spark: SparkSession, target: str) -> DataFrame:
    """The orders kept by ``merge_orders``."""
    columns = [f"line.{name}" for name in ("brand", "customer_id", "order_date", "channel_id", SUBTOTAL)]
    return read_upserted(spark, target).select("order_id", *columns, "n_lines")


def order_dedup_by_order_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per order after the order drops and the later files that send orders again."""
    feed = read_table(spark, tables_dir, "order_feed")
    target = work_dir(spark, "merged_orders")
    buckets = feed.count() // BUCKET_ORDERS + 1
    merge_orders(feed, target, buckets)
    merge_orders(read_table(spark, tables_dir, "order_resends"), target, buckets)
    return merged_orders(spark, target)


REASONS = ("wrong_field_count", "bad_integer", "bad_date", "bad_amount")


def classify_lines(parsed: DataFrame) -> DataFrame:
    """Adds ``kind``: header, blank, good, or the first failed check of a data line."""
    ints_ok = F.col("customer_id_int").isNotNull() & F.col("order_id_int").isNotNull() & F.col("channel_id_int").isNotNull()
    kind = (
        F.when(F.col("is_header"), F.lit("header"))
        .when(F.col("is_blank"), F.lit("blank"))
        .when(F.col("n_fields") != 6, F.lit("wrong_field_count"))
        .when(~ints_ok, F.lit("bad_integer"))
        .when(F.col("order_ts").isNull(), F.lit("bad_date"))
        .when(F.col("subtotal").isNull(), F.lit("bad_amount"))
        .otherwise(F.lit("good"))
    )
    return parsed.withColumn("kind", kind)


def order_line_validation(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Per file: all lines, headers, blanks, good lines and bad lines by first failed check.

    Lines are parsed once; their kinds (with the text of bad lines only) are staged in
    the shared work folder, and both the quarantine table (``file_path, line_number, line,
    reason``) and the per-file counts are read from that stage.
    """
    base = work_dir(spark, "order_line_validation")
    classified = classify_lines(_feed(spark, tables_dir))
    is_bad = F.col("kind").isin(*REASONS)
    classified.select("file_path", "line_number", "kind", F.when(is_bad, F.col("line")).alias("line")).write.parquet(
        f"{base}/line_kinds"
    )
    line_kinds = spark.read.parquet(f"{base}/line_kinds")
    bad = line_kinds.filter(is_bad).select("file_path", "line_number", "line", F.col("kind").alias("reason"))
    write_table(bad, quarantine or unique_name("order_quarantine"), f"{base}/quarantine", "append")
    return line_kinds.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "header").alias("header_lines"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if(F.col("kind") == "good").alias("good_lines"),
        *[F.count_if(F.col("kind") == r).alias(r) for r in REASONS],
    )


def clean_orders(rate: float = DEFAULT_TAX_RATE):
    """A reusable chain: parse the lines header-aware, keep valid orders, add the taxed total."""

    def parse(feed: DataFrame) -> DataFrame:
        return parsed_orders(feed)

    def keep_valid(parsed: DataFrame) -> DataFrame:
        return valid_orders(parsed)

    def taxed(rows: DataFrame) -> DataFrame:
        return add_tax(rows, SUBTOTAL, "ORDER_SUBTOTAL_AFTER_TAX", rate)

    def chain(feed: DataFrame) -> DataFrame:
        return feed.transform(parse).transform(keep_valid).transform(taxed)

    return chain


def composite_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order-cleaning chain run as one transformation over the order drops."""
    return read_table(spark, tables_dir, "order_feed").transform(clean_orders())


# Reference SQL (DuckDB) for the jobs above.  ORDER_LINES_SQL parses every line of the
# order drops the same way (header-aware, quoted CSV); each query adds a final SELECT.


def order_lines_sql(ascii_only: bool = False) -> str:
    line = "regexp_replace(line, '[^\\x00-\\x7F]', '', 'g')" if ascii_only else "line"
    return rf"""
WITH raw AS (SELECT file_path, line_number, line, {line} AS t FROM order_feed),
s AS (SELECT *, coalesce(regexp_full_match(t, '\s*'), true) AS is_blank,
             list_transform(regexp_extract_all(',' || t, ', *("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)', 1),
                            lambda x: CASE WHEN starts_with(x, '"')
                                           THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)', 1), '""', '"')
                                                || regexp_extract(x, '^"(?:[^"]|"")*"(.*)$', 1)
                                           ELSE x END) AS fields
      FROM raw),
h AS (SELECT *, NOT is_blank AND len(fields) = 6
                AND list_sort(fields) = list_sort(['brand', 'customer_id', 'order_id', 'order_date', 'channel_id',
                                                   'ORDER_SUBTOTAL_BEFORE_DDDCT']) AS is_header
      FROM s),
fh AS (SELECT file_path, arg_min(fields, line_number) AS header FROM h WHERE is_header GROUP BY file_path),
n AS (SELECT h.*, coalesce(fh.header, ['brand', 'customer_id', 'order_id', 'order_date', 'channel_id',
                                         'ORDER_SUBTOTAL_BEFORE_DDDCT']) AS hdr
      FROM h LEFT JOIN fh USING (file_path)),
f AS (SELECT file_path, line_number, line, is_blank, is_header, CASE WHEN is_blank THEN 0 ELSE len(fields) END AS n_fields,
             fields[list_position(hdr, 'brand')] AS brand,
             fields[list_position(hdr, 'customer_id')] AS customer_id,
             fields[list_position(hdr, 'order_id')] AS order_id,
             fields[list_position(hdr, 'order_date')] AS order_date,
             fields[list_position(hdr, 'channel_id')] AS channel_id,
             fields[list_position(hdr, 'ORDER_SUBTOTAL_BEFORE_DDDCT')] AS subtotal_text
      FROM n),
p AS (SELECT f.*,
             CASE WHEN regexp_full_match(customer_id, '[+-]?[0-9]+') THEN try_cast(customer_id AS BIGINT) END AS cust,
             CASE WHEN regexp_full_match(order_id, '[+-]?[0-9]+') THEN try_cast(order_id AS BIGINT) END AS oid,
             CASE WHEN regexp_full_match(channel_id, '[+-]?[0-9]+') THEN try_cast(channel_id AS BIGINT) END AS chan,
             CASE WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                  THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S')
                  WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  THEN try_strptime(order_date, '%Y-%m-%d') END AS ts,
             CASE WHEN regexp_full_match(subtotal_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                  THEN CAST(subtotal_text AS DOUBLE) END AS sub
      FROM f),
v AS (SELECT p.*, NOT is_header AND NOT is_blank AS is_data,
             NOT is_header AND NOT is_blank AND n_fields = 6 AND cust IS NOT NULL AND oid IS NOT NULL
               AND chan IS NOT NULL AND ts IS NOT NULL AND sub IS NOT NULL AS is_valid
      FROM p)
"""


TAXED_COST_MEANS_SQL = order_lines_sql() + """
SELECT cust AS customer_id, avg(sub) AS mean_cost, avg(sub * 1.13) AS mean_total
FROM v WHERE is_data AND n_fields = 6 AND cust IS NOT NULL AND sub IS NOT NULL GROUP BY cust
"""

ORDER_LINE_VALIDATION_SQL = order_lines_sql() + """,
k AS (SELECT file_path, CASE WHEN is_header THEN 'header' WHEN is_blank THEN 'blank'
                            WHEN n_fields <> 6 THEN 'wrong_field_count'
                            WHEN cust IS NULL OR oid IS NULL OR chan IS NULL THEN 'bad_integer'
                            WHEN ts IS NULL THEN 'bad_date' WHEN sub IS NULL THEN 'bad_amount' ELSE 'good' END AS kind
      FROM v)
SELECT file_path, count(*) AS lines, count_if(kind = 'header') AS header_lines, count_if(kind = 'blank') AS blank_lines,
       count_if(kind = 'good') AS good_lines, count_if(kind = 'wrong_field_count') AS wrong_field_count,
       count_if(kind = 'bad_integer') AS bad_integer, count_if(kind = 'bad_date') AS bad_date,
       count_if(kind = 'bad_amount') AS bad_amount
FROM k GROUP BY file_path
"""

LOAD_WITH_ERROR_BUDGET_SQL = order_lines_sql() + """
SELECT count_if(is_data) AS data_lines, count_if(is_data AND NOT is_valid) AS bad_lines,
       CASE WHEN count_if(is_data AND NOT is_valid) <= 0 THEN count_if(is_valid) ELSE 0 END AS loaded_rows,
       count_if(is_data AND NOT is_valid) <= 0 AS accepted
FROM v
"""

ORDER_VALUE_SEGMENTS_SQL = order_lines_sql() + """
SELECT brand, cust AS customer_id, oid AS order_id, ts AS order_date, chan AS channel_id,
       sub AS ORDER_SUBTOTAL_BEFORE_DDDCT, sub * 1.13 AS ORDER_SUBTOTAL_AFTER_TAX,
       CASE WHEN sub > (SELECT avg(sub) FROM v WHERE is_valid) THEN 'High' ELSE 'Low' END AS LTV
FROM v WHERE is_valid
"""

COMPOSITE_TRANSFORM_SQL = order_lines_sql() + r"""
SELECT regexp_replace(brand, '^\s+|\s+$', '', 'g') AS brand, cust AS customer_id, oid AS order_id, ts AS order_date,
       chan AS channel_id, sub AS ORDER_SUBTOTAL_BEFORE_DDDCT, sub * 1.13 AS ORDER_SUBTOTAL_AFTER_TAX
FROM v WHERE is_valid
"""

ORDER_LOAD_SQL = order_lines_sql(ascii_only=True) + r"""
SELECT regexp_replace(brand, '^\s+|\s+$', '', 'g') AS brand, cust AS customer_id, oid AS order_id,
       CAST(ts AS DATE) AS order_date, chan AS channel_id, sub AS ORDER_SUBTOTAL_BEFORE_DDDCT
FROM v WHERE is_valid AND CAST(ts AS DATE) = DATE '2026-01-17'
"""

ORDER_DEDUP_SQL = order_lines_sql().replace("FROM order_feed)", "FROM (FROM order_feed UNION ALL FROM order_resends))") + r"""
SELECT oid AS order_id,
       unnest(arg_max({brand: regexp_replace(brand, '^\s+|\s+$', '', 'g'), customer_id: cust,
                       order_date: CAST(ts AS DATE), channel_id: chan, ORDER_SUBTOTAL_BEFORE_DDDCT: sub},
                      {d: regexp_extract(file_path, '(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), f: file_path, n: line_number})),
       count(*) AS n_lines
FROM v WHERE is_valid GROUP BY oid
"""

BRAND_FISCAL_WEEK_SQL = order_lines_sql() + r""",
w AS (SELECT CAST(substr(weekStart, 1, 10) AS DATE) AS s, CAST(substr(weekEnd, 1, 10) AS DATE) AS e, year, week
      FROM fiscal_weeks),
d AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day, s, year, week FROM w WHERE s <= e),
fd AS (SELECT day, year, week FROM d QUALIFY row_number() OVER (PARTITION BY day ORDER BY s, year, week) = 1),
u AS (SELECT DISTINCT regexp_replace(brand, '^\s+|\s+$', '', 'g') AS brand, cust, oid, ts, chan, sub FROM v WHERE is_valid)
SELECT u.brand, fd.year AS fiscal_year, fd.week AS fiscal_week, count(*) AS orders, sum(sub) AS subtotal,
       sum(sub) * 1.13 AS subtotal_after_tax
FROM u LEFT JOIN fd ON fd.day = CAST(u.ts AS DATE) GROUP BY ALL
"""
