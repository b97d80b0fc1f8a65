"""Single-operator jobs over the platform tables: projections, filters, cleaning, scalar
functions, keyed aggregations, ordering and log triage.  Each shows one operator on real
inputs; the end-to-end jobs in the other modules chain the same operators.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import relative_date, wall_time_in_zone
from tessera.functions.text import count_line, last_digits, mask_non_ascii, strip_non_ascii, tokens
from tessera.operators.aggregates import global_mean as mean_of, mean_by_key as means, sum_by_key as sums
from tessera.operators.cleaning import (
    DEFAULT_TAX_RATE,
    add_tax as taxed,
    coerce_to_schema as coerce,
    drop_missing as without_missing,
    flag_present as flagged,
    scale_round,
)
from tessera.operators.joins import attach_stores, local_wall_time
from tessera.operators.logs import alert_digest, problem_lines
from tessera.operators.ordering import global_positions
from tessera.plans.bus import BUS_EVENTS_SQL
from tessera.plans.logs import DEFAULT_SUPPRESSION_RULES
from tessera.plans.orders import order_lines_sql
from tessera.session import scalar, unique_name, use_utc, work_dir
from tessera.sinks.tables import replace_partition as replace_one_partition
from tessera.sinks.tables import write_table as load_table
from tessera.sources.bus import order_events
from tessera.sources.notices import decode_notifications as notification_columns
from tessera.sources.notices import distinct_messages, merged_fields
from tessera.sources.order_feed import ORDER_COLUMNS, is_valid_order, order_fields, parsed_orders
from tessera.sources.tables import read_table


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with columns selected, renamed and derived by arithmetic."""
    c = read_table(spark, tables_dir, "customer")
    return c.select(
        F.col("c_custkey").alias("id"),
        F.col("c_name").alias("name"),
        F.col("c_mktsegment").alias("segment"),
        (F.col("c_custkey") * 2).alias("id_times_2"),
        (F.col("c_acctbal") + 5).alias("balance_plus_5"),
    )


def split_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines split at every comma (no quoting) and cast in the standard column order;
    ``fields_ok`` flags lines whose field count is not six instead of failing the job."""
    feed = read_table(spark, tables_dir, "order_feed")
    parts = F.split(F.col("line"), ",")
    return feed.select(
        "file_path",
        "line_number",
        F.size(parts).alias("n_fields"),
        (F.size(parts) == len(ORDER_COLUMNS)).alias("fields_ok"),
        F.get(parts, 0).alias("brand"),
        F.get(parts, 1).try_cast("long").alias("customer_id"),
        F.get(parts, 2).try_cast("long").alias("order_id"),
        F.get(parts, 3).alias("order_date"),
        F.get(parts, 4).try_cast("long").alias("channel_id"),
        F.get(parts, 5).try_cast("double").alias("subtotal"),
    )


def parse_csv_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines parsed as quoted CSV into the six named text fields of their file's header."""
    return order_fields(read_table(spark, tables_dir, "order_feed"))


ORDER_SCHEMA = (
    "brand string, customer_id bigint, order_id bigint, order_date timestamp_ntz, channel_id bigint, "
    "ORDER_SUBTOTAL_BEFORE_DDDCT double"
)


def coerce_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order data lines coerced value by value to the declared order schema (junk becomes null)."""
    fields = order_fields(read_table(spark, tables_dir, "order_feed")).filter(~F.col("is_header") & ~F.col("is_blank"))
    return coerce(fields, ORDER_SCHEMA)


def add_tax(spark: SparkSession, tables_dir: str, rate: float = DEFAULT_TAX_RATE) -> DataFrame:
    """Orders with their total price taxed at ``rate``."""
    orders = read_table(spark, tables_dir, "orders").select("o_orderkey", "o_totalprice")
    return taxed(orders, "o_totalprice", "total", rate)


def filter_business_date(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2026, 3, 1)) -> DataFrame:
    """Order events whose event time falls on ``day`` (UTC), as a half-open time range."""
    use_utc(spark)
    start = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
    events = order_events(read_table(spark, tables_dir, "bus_records"))
    in_day = (F.col("event_ts") >= F.lit(start)) & (F.col("event_ts") < F.lit(start + dt.timedelta(days=1)))
    return events.filter(in_day).select("topic", "partition", "offset", "event_id", "store_number", "event_ts")


def filter_by_value(spark: SparkSession, tables_dir: str, status: str = "F", first_year: int = 1998) -> DataFrame:
    """Orders of one status (null-safe equality) placed in ``first_year`` or later."""
    orders = read_table(spark, tables_dir, "orders")
    since = dt.datetime(first_year, 1, 1)
    return orders.filter(F.col("o_orderstatus").eqNullSafe(status) & (F.col("o_orderdate") >= F.lit(since)))


def drop_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases with both a purchase time and a quantity."""
    return without_missing(read_table(spark, tables_dir, "movie_guests"), ["create_ts", "quantity"])


def flag_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with their quality label, if any, and a flag telling whether one is known."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    return flagged(docs.join(labels, "doc_id", "left"), "quality", "has_label")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every document with its position in the document."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", F.posexplode(tokens(F.col("text"))).alias("position", "token"))


def format_strings(spark: SparkSession, tables_dir: str, prefix: str = "ORD-") -> DataFrame:
    """Orders labelled ``'priority: key'`` and coded with a prefix and the key's last four digits."""
    orders = read_table(spark, tables_dir, "orders")
    return orders.select(
        "o_orderkey",
        count_line(F.col("o_orderpriority"), F.col("o_orderkey")).alias("label"),
        F.concat(F.lit(prefix), last_digits(F.col("o_orderkey"))).alias("order_code"),
    )


def ascii_sanitize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document texts with non-ASCII characters dropped, and with each replaced by ``?``."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", strip_non_ascii(F.col("text")).alias("ascii_text"), mask_non_ascii(F.col("text")).alias("masked_text"))


def scale_round_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue box office in millions, rounded to two decimals (halves away from zero)."""
    films = read_table(spark, tables_dir, "biopic_catalog")
    return films.select("title", "box_office", scale_round(F.col("box_office")).alias("earnings_millions"))


def merge_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each notification's payload fields overlaid with its attributes (attributes win)."""
    notices = distinct_messages(read_table(spark, tables_dir, "bucket_notices"))
    return notices.select("message_id", merged_fields(F.col("data"), F.col("attributes")).alias("fields"))


def relative_dates(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2026, 6, 30), days: int = 7) -> DataFrame:
    """As-of dates (today, yesterday, today plus ``days``) as values and ``yyyyMMdd`` text,
    with each purchase's distance in days from the as-of date."""
    purchases = read_table(spark, tables_dir, "movie_guests").select("mid", "member_id", "create_ts")
    return purchases.select(
        "mid",
        "member_id",
        "create_ts",
        relative_date(as_of, 0).alias("today"),
        relative_date(as_of, -1).alias("yesterday"),
        relative_date(as_of, days).alias("later"),
        relative_date(as_of, -1, "yyyyMMdd").alias("yesterday_text"),
        F.datediff(F.lit(as_of), F.to_date("create_ts")).alias("days_before_as_of"),
    )


REPORTING_ZONE = "America/Toronto"


def convert_timezone(spark: SparkSession, tables_dir: str, reporting_zone: str = REPORTING_ZONE) -> DataFrame:
    """Bus event times as the store's local wall time and as wall time in a reporting zone."""
    use_utc(spark)
    events = order_events(read_table(spark, tables_dir, "bus_records"), topics=None).filter(F.col("event_ts").isNotNull())
    joined = attach_stores(spark, events, read_table(spark, tables_dir, "store_locations"))
    local = local_wall_time(F.col("event_ts"))
    return joined.select(
        "topic",
        "partition",
        "offset",
        "store_number",
        "tz",
        local.alias("local_ts"),
        F.when(local.isNotNull(), wall_time_in_zone(F.col("event_ts"), F.lit(reporting_zone))).alias("reporting_ts"),
    )


def sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extended price summed per order, with the line count."""
    lines = read_table(spark, tables_dir, "lineitem")
    return sums(lines, ["l_orderkey"], "l_extendedprice", "total_price").withColumnRenamed("n", "lines")


def mean_by_key(spark: SparkSession, tables_dir: str, rate: float = DEFAULT_TAX_RATE) -> DataFrame:
    """Per customer, mean order total and mean taxed total, in one aggregation."""
    orders = read_table(spark, tables_dir, "orders")
    return means(orders, ["o_custkey"], {"mean_cost": F.col("o_totalprice"), "mean_total": F.col("o_totalprice") * F.lit(rate)})


def global_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean order total over all orders (one row)."""
    return mean_of(read_table(spark, tables_dir, "orders"), "o_totalprice", "mean_totalprice")


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows with exact duplicates removed."""
    return read_table(spark, tables_dir, "biopic_catalog").distinct()


def sort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders in a total order (priority, then total descending, then key) renumbered from 1."""
    orders = read_table(spark, tables_dir, "orders").select("o_orderkey", "o_orderpriority", "o_totalprice")
    order = [F.col("o_orderpriority").asc_nulls_last(), F.col("o_totalprice").desc_nulls_last(), F.col("o_orderkey").asc()]
    return global_positions(orders, order, out="row_no")


def classify_vs_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders labelled ``High`` when their total is strictly above the mean, else ``Low``."""
    orders = read_table(spark, tables_dir, "orders").select("o_orderkey", "o_totalprice")
    mean = scalar(orders, F.avg("o_totalprice"))
    return orders.withColumn("LTV", F.when(F.col("o_totalprice") > F.lit(mean), F.lit("High")).otherwise(F.lit("Low")))


def log_problem_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every error, warning and critical line of the job logs with its record fields."""
    return problem_lines(read_table(spark, tables_dir, "job_log"))


def log_suppress(spark: SparkSession, tables_dir: str, rules: Sequence[str] = DEFAULT_SUPPRESSION_RULES) -> DataFrame:
    """Problem lines left after the suppression rules."""
    return problem_lines(read_table(spark, tables_dir, "job_log"), rules)


def stream_decode_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications decoded into the typed history columns, each message once (the same
    decoding the history stream applies to each micro-batch)."""
    return notification_columns(distinct_messages(read_table(spark, tables_dir, "bucket_notices")))


def write_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders loaded twice into a table created on first use: replace, then append."""
    rows = parsed_orders(read_table(spark, tables_dir, "order_feed")).filter(is_valid_order())
    typed = rows.select(
        "brand", F.col("customer_id_int").alias("customer_id"), F.col("order_id_int").alias("order_id"),
        F.col("order_ts").alias("order_date"), F.col("channel_id_int").alias("channel_id"),
        F.col("subtotal").alias("ORDER_SUBTOTAL_BEFORE_DDDCT"),
    )
    name, location = unique_name("orders_loaded"), work_dir(spark, "write_table")
    load_table(typed, name, location, "overwrite")
    load_table(typed, name, location, "append")
    return spark.table(name)


def write_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job-log lines written as text files, one line per row, and read back."""
    target = work_dir(spark, "write_text")
    read_table(spark, tables_dir, "job_log").select("line").write.text(target)
    return spark.read.text(target).select(F.col("value").alias("line"))



# Reference SQL (DuckDB) for the jobs above with their default parameters.

PROJECT_COLUMNS_SQL = """
SELECT c_custkey AS id, c_name AS name, c_mktsegment AS segment, c_custkey * 2 AS id_times_2, c_acctbal + 5 AS balance_plus_5
FROM customer
"""

ADD_TAX_SQL = "SELECT o_orderkey, o_totalprice, o_totalprice * 1.13 AS total FROM orders"

FILTER_BY_VALUE_SQL = """
SELECT * FROM orders WHERE o_orderstatus IS NOT DISTINCT FROM 'F' AND o_orderdate >= TIMESTAMP '1998-01-01'
"""

DROP_MISSING_SQL = "SELECT * FROM movie_guests WHERE create_ts IS NOT NULL AND quantity IS NOT NULL"

FLAG_PRESENT_SQL = """
SELECT d.doc_id, d.lang, l.quality, l.quality IS NOT NULL AS has_label FROM documents d LEFT JOIN labels l USING (doc_id)
"""

TOKENIZE_SQL = r"""
WITH t AS (SELECT doc_id, regexp_extract_all(text, '[\p{L}\p{N}_'']+') AS toks FROM documents)
SELECT doc_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, unnest(toks) AS token FROM t
"""

FORMAT_STRINGS_SQL = """
SELECT o_orderkey, o_orderpriority || ': ' || CAST(o_orderkey AS VARCHAR) AS label,
       'ORD-' || right('0000' || CAST(o_orderkey AS VARCHAR), 4) AS order_code
FROM orders
"""

SCALE_ROUND_SQL = """
SELECT title, box_office, CAST(round(CAST(box_office AS DECIMAL(38,10)) / 1000000, 2) AS DOUBLE) AS earnings_millions
FROM biopic_catalog
"""

RELATIVE_DATES_SQL = """
SELECT mid, member_id, create_ts, DATE '2026-06-30' AS today, DATE '2026-06-29' AS yesterday, DATE '2026-07-07' AS later,
       '20260629' AS yesterday_text, CAST(DATE '2026-06-30' - CAST(create_ts AS DATE) AS INTEGER) AS days_before_as_of
FROM movie_guests
"""

SUM_BY_KEY_SQL = "SELECT l_orderkey, sum(l_extendedprice) AS total_price, count(*) AS lines FROM lineitem GROUP BY l_orderkey"

MEAN_BY_KEY_SQL = """
SELECT o_custkey, avg(o_totalprice) AS mean_cost, avg(o_totalprice * 1.13) AS mean_total FROM orders GROUP BY o_custkey
"""

GLOBAL_MEAN_SQL = "SELECT avg(o_totalprice) AS mean_totalprice FROM orders"

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM biopic_catalog"

SORT_ROWS_SQL = """
SELECT o_orderkey, o_orderpriority, o_totalprice,
       row_number() OVER (ORDER BY o_orderpriority ASC NULLS LAST, o_totalprice DESC NULLS LAST, o_orderkey) AS row_no
FROM orders
"""

CLASSIFY_VS_MEAN_SQL = """
SELECT o_orderkey, o_totalprice, CASE WHEN o_totalprice > (SELECT avg(o_totalprice) FROM orders) THEN 'High' ELSE 'Low' END AS LTV
FROM orders
"""

_PROBLEM_SQL = r"""
SELECT log_file, line_number, line,
       CASE WHEN rec THEN strptime(substr(line, 1, 19), '%Y-%m-%d %H:%M:%S') END AS logged_at,
       CASE WHEN rec THEN regexp_extract(line, '^.{19} \[([A-Z]+)\]', 1) END AS level,
       CASE WHEN rec THEN nullif(regexp_extract(line, '^(\S+ \S+) \[([A-Z]+)\] : <([^>]*)> : (.*)$', 3), '') END AS origin,
       CASE WHEN rec THEN regexp_extract(line, '^(\S+ \S+) \[([A-Z]+)\] : <([^>]*)> : (.*)$', 4) END AS message
FROM (SELECT *, regexp_matches(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \[(DEBUG|INFO|WARNING|ERROR|CRITICAL)\] : ') AS rec
      FROM job_log)
WHERE (contains(line, 'ERROR') OR contains(line, 'WARNING') OR contains(line, 'CRITICAL'))
"""

LOG_PROBLEM_LINES_SQL = _PROBLEM_SQL

LOG_SUPPRESS_SQL = _PROBLEM_SQL + " AND NOT (contains(line, 'ERROR_BUDGET') AND contains(line, 'accepted'))"

WRITE_TEXT_SQL = "SELECT line FROM job_log"


def lookback_range(spark: SparkSession, tables_dir: str, days_to_start: int = -1, rollback: int = 6) -> DataFrame:
    """Per purchase, the lookback window anchored at its purchase date:
    ``last = date + days_to_start`` and ``first = last - rollback``."""
    purchases = read_table(spark, tables_dir, "movie_guests").select("mid", "member_id", "create_ts")
    last = F.date_add(F.to_date("create_ts"), days_to_start)
    return purchases.select("mid", "member_id", "create_ts", F.date_sub(last, rollback).alias("first_date"), last.alias("last_date"))


def log_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file, the digest of every problem line, before any suppression rule."""
    return alert_digest(read_table(spark, tables_dir, "job_log"))


def replace_partition(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2026, 3, 1)) -> DataFrame:
    """Reloads one event date of decoded order events into a table partitioned by event date.

    The load runs twice to show that it is idempotent; other dates are untouched.  Returns
    the reloaded partition.
    """
    use_utc(spark)
    events = order_events(read_table(spark, tables_dir, "bus_records")).filter(F.col("event_ts").isNotNull())
    rows = events.select("event_id", "store_number", "event_ts", "amount", F.to_date("event_ts").alias("event_date"))
    name, location = unique_name("order_events_by_date"), work_dir(spark, "replace_partition")
    for _ in range(2):
        replace_one_partition(rows.filter(F.col("event_date") == F.lit(day)), name, location, "event_date", day.isoformat())
    return spark.table(name).filter(F.col("event_date") == F.lit(day))


LOOKBACK_RANGE_SQL = """
SELECT mid, member_id, create_ts, CAST(create_ts AS DATE) - 7 AS first_date, CAST(create_ts AS DATE) - 1 AS last_date
FROM movie_guests
"""

PARSE_CSV_COLUMN_SQL = order_lines_sql() + """
SELECT file_path, line_number, line, n_fields, is_header, is_blank, brand, customer_id, order_id, order_date,
       channel_id, subtotal_text AS ORDER_SUBTOTAL_BEFORE_DDDCT
FROM v
"""

COERCE_TO_SCHEMA_SQL = order_lines_sql() + r"""
SELECT regexp_replace(brand, '^\s+|\s+$', '', 'g') AS brand,
       CASE WHEN regexp_full_match(customer_id, '\s*[+-]?([0-9]+(\.0*)?|\.0+)\s*')
            THEN try_cast(try_cast(trim(customer_id) AS DECIMAL(38,0)) AS BIGINT) END AS customer_id,
       CASE WHEN regexp_full_match(order_id, '\s*[+-]?([0-9]+(\.0*)?|\.0+)\s*')
            THEN try_cast(try_cast(trim(order_id) AS DECIMAL(38,0)) AS BIGINT) END AS order_id,
       try_cast(order_date AS TIMESTAMP) AS order_date,
       CASE WHEN regexp_full_match(channel_id, '\s*[+-]?([0-9]+(\.0*)?|\.0+)\s*')
            THEN try_cast(try_cast(trim(channel_id) AS DECIMAL(38,0)) AS BIGINT) END AS channel_id,
       try_cast(subtotal_text AS DOUBLE) AS ORDER_SUBTOTAL_BEFORE_DDDCT
FROM v WHERE NOT is_header AND NOT is_blank
"""

ASCII_SANITIZE_SQL = r"""
SELECT doc_id, regexp_replace(text, '[^\x00-\x7F]', '', 'g') AS ascii_text,
       regexp_replace(text, '[^\x00-\x7F]', '?', 'g') AS masked_text
FROM documents
"""

FILTER_BUSINESS_DATE_SQL = BUS_EVENTS_SQL + """
SELECT topic, "partition", "offset", event_id, store_number, event_ts FROM o
WHERE topic = 'store-orders' AND event_ts >= TIMESTAMP '2026-03-01' AND event_ts < TIMESTAMP '2026-03-02'
"""

REPLACE_PARTITION_SQL = BUS_EVENTS_SQL + """
SELECT event_id, store_number, event_ts, amount, CAST(event_ts AS DATE) AS event_date FROM o
WHERE topic = 'store-orders' AND CAST(event_ts AS DATE) = DATE '2026-03-01'
"""

SPLIT_TYPED_SQL = """
WITH p AS (SELECT file_path, line_number, string_split(line, ',') AS f FROM order_feed)
SELECT file_path, line_number, CAST(len(f) AS INTEGER) AS n_fields, len(f) = 6 AS fields_ok, f[1] AS brand,
       try_cast(f[2] AS BIGINT) AS customer_id, try_cast(f[3] AS BIGINT) AS order_id, f[4] AS order_date,
       try_cast(f[5] AS BIGINT) AS channel_id, try_cast(f[6] AS DOUBLE) AS subtotal
FROM p
"""

WRITE_TABLE_SQL = order_lines_sql() + """
SELECT brand, cust AS customer_id, oid AS order_id, ts AS order_date, chan AS channel_id, sub AS ORDER_SUBTOTAL_BEFORE_DDDCT
FROM v, range(2) WHERE is_valid
"""
