"""Jobs over the movie rental model: ``movies``, ``members``, ``reviews``, ``movie_guests``.

The tables are exports of keyed tables and carry repeated rows, dangling references and
popular movies and members.  Children are aggregated to one row per key *before* they
are joined, so a popular movie never multiplies rows and joins are one-to-one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import day_spine, lookback_bounds, whole_days_between
from tessera.operators.aggregates import group_values as gather_values
from tessera.operators.cleaning import conform_columns as conform
from tessera.operators.joins import attach_fiscal, cogroup_lists
from tessera.operators.ordering import top_k
from tessera.session import unique_name, work_dir
from tessera.sinks import files
from tessera.sinks.tables import copy_table as copy_catalog_table
from tessera.sinks.tables import create_table_if_absent, describe_table as describe
from tessera.sources.tables import read_table

REVENUE_TYPE = "decimal(23,0)"
TITLE_LIMIT = 45


def _movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies with exported copies collapsed (rows equal in ``mid`` are copies)."""
    return read_table(spark, tables_dir, "movies").dropDuplicates(["mid"])


def _purchase_totals(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("mid").agg(F.sum("quantity").cast("long").alias("quantity"))


def _revenue(quantity: str = "quantity", price: str = "price"):
    return (F.col(quantity).cast("decimal(20,0)") * F.col(price)).cast(REVENUE_TYPE)


def rating_revenue_view(
    spark: SparkSession, tables_dir: str, view: str = "v_movie_rating", fanout: bool = False
) -> DataFrame:
    """Per movie with reviews and purchases: mean rating and revenue (quantity times price).

    Revenue is the true revenue: reviews and purchases are reduced to one row per movie
    before joining, so the number of reviews never multiplies it.  ``fanout=True`` gives
    what joining every review to every purchase would sum (revenue times the number of
    reviews) without building those pairs.  Registered as ``view``.
    """
    ratings = read_table(spark, tables_dir, "reviews").groupBy("mid").agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("_reviews")
    )
    bought = _purchase_totals(read_table(spark, tables_dir, "movie_guests"))
    revenue = _revenue()
    if fanout:
        revenue = (revenue * F.col("_reviews")).cast(REVENUE_TYPE)
    result = (
        _movies(spark, tables_dir)
        .join(ratings, "mid")
        .join(bought, "mid")
        .select("mid", "title", "avg_rating", revenue.alias("revenue"))
    )
    result.createOrReplaceTempView(view)
    return spark.table(view)


def top_movies_by_revenue(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` movies with the highest revenue, ties broken by ``mid``."""
    bought = _purchase_totals(read_table(spark, tables_dir, "movie_guests"))
    revenue = (
        _movies(spark, tables_dir)
        .join(bought, "mid")
        .select("mid", "title", _revenue().alias("revenue"))
        .filter(F.col("revenue").isNotNull())
    )
    return top_k(revenue, [F.col("revenue").desc(), F.col("mid").asc()], k).select("rank", "mid", "title", "revenue")


def member_purchase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member: purchases, quantity, spend at movie prices, distinct movies, first and last time.

    Purchases are first reduced to one row per (member, movie), which both feeds the
    distinct-movie count and shrinks the join to movie prices.
    """
    pairs = (
        read_table(spark, tables_dir, "movie_guests")
        .groupBy("member_id", "mid")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum("quantity").cast("long").alias("quantity"),
            F.min("create_ts").alias("first_ts"),
            F.max("create_ts").alias("last_ts"),
        )
    )
    priced = pairs.join(_movies(spark, tables_dir).select("mid", "price"), "mid", "left")
    per_member = priced.groupBy("member_id").agg(
        F.sum("purchases").alias("purchases"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
        F.coalesce(F.sum(_revenue()), F.lit(0)).cast(REVENUE_TYPE).alias("spend"),
        F.count(F.lit(1)).alias("movies"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    members = read_table(spark, tables_dir, "members").select("member_id", "member_name")
    return members.join(per_member, "member_id", "left").select(
        "member_id",
        "member_name",
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        F.coalesce("total_quantity", F.lit(0)).cast("long").alias("total_quantity"),
        F.coalesce("spend", F.lit(0).cast(REVENUE_TYPE)).alias("spend"),
        F.coalesce("movies", F.lit(0)).cast("long").alias("movies"),
        "first_ts",
        "last_ts",
    )


def group_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie, every rating of its reviews in one ascending list, nulls last."""
    reviews = read_table(spark, tables_dir, "reviews")
    return gather_values(reviews, "mid", "rating", "ratings").withColumnRenamed("n_ratings", "n_reviews")


def cogroup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member, the ids of their reviews and the movies they bought (empty lists when none)."""
    reviews = read_table(spark, tables_dir, "reviews")
    purchases = read_table(spark, tables_dir, "movie_guests")
    return cogroup_lists(reviews, purchases, "member_id", "review_id", "mid", "review_ids", "purchased_mids")


def fiscal_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase with the fiscal year, week, quarter and period of its purchase date."""
    purchases = read_table(spark, tables_dir, "movie_guests").withColumn("business_date", F.to_date("create_ts"))
    weeks = read_table(spark, tables_dir, "fiscal_weeks")
    return attach_fiscal(purchases, F.col("business_date"), weeks).select(
        "mid", "member_id", "create_ts", "quantity", "business_date",
        "fiscal_year", "fiscal_week", "fiscal_quarter", "fiscal_period",
    )


DEFAULT_AS_OF = dt.date(2026, 6, 30)  # with the defaults below: 2026-06-23 to 2026-06-29


def lookback_window_filter(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, days_to_start: int = -1, rollback: int = 6
) -> DataFrame:
    """Purchases dated within ``[as_of + days_to_start - rollback, as_of + days_to_start]``.

    The bounds are literals, so the filter reaches the Parquet scan as a range predicate.
    """
    first, last = lookback_bounds(as_of, days_to_start, rollback)
    ts = F.col("create_ts")
    in_window = (ts >= first.cast("timestamp_ntz")) & (ts < F.date_add(last, 1).cast("timestamp_ntz"))
    return (
        read_table(spark, tables_dir, "movie_guests")
        .filter(in_window)
        .select("mid", "member_id", "create_ts", "quantity", first.alias("first_date"), last.alias("last_date"))
    )


def _member_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        read_table(spark, tables_dir, "movie_guests")
        .filter(F.col("create_ts").isNotNull())
        .groupBy("member_id")
        .agg(F.min("create_ts").alias("first_ts"), F.max("create_ts").alias("last_ts"))
    )


def days_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member, whole days between the first and last purchase time, rounded down."""
    span = _member_span(spark, tables_dir)
    return span.select("member_id", "first_ts", "last_ts", whole_days_between(F.col("first_ts"), F.col("last_ts")).alias("days"))


def date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member, every day from the first purchase date to the last, both included."""
    span = _member_span(spark, tables_dir)
    return span.select("member_id", F.explode(day_spine(F.to_date("first_ts"), F.to_date("last_ts"))).alias("day"))


def generate_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per unit of each purchase: ``i`` from 0 to quantity - 1 (none when not positive)."""
    purchases = read_table(spark, tables_dir, "movie_guests")
    units = F.when(
        F.col("quantity") > 0, F.sequence(F.lit(0).cast("long"), F.col("quantity").cast("long") - 1)
    ).otherwise(F.array().cast("array<bigint>"))
    return purchases.select("mid", "member_id", "quantity", F.explode(units).alias("i"))


def audit_keys(spark: SparkSession, tables_dir: str, limit: int = TITLE_LIMIT) -> DataFrame:
    """Primary-key duplicates, null keys and over-long text columns of the rental tables.

    Each table is read once: one aggregation per key value (rows with a null key form one
    group) yields its row count and its over-long rows, and each group then becomes zero
    or more violation rows.
    """
    specs = [
        ("movies", ["mid"], "title"),
        ("members", ["member_id"], "member_name"),
        ("reviews", ["review_id"], "review"),
        ("movie_guests", ["mid", "member_id"], None),
    ]
    parts = []
    for table, keys, text_col in specs:
        df = read_table(spark, tables_dir, table)
        has_null_key = F.lit(False)
        for k in keys:
            has_null_key = has_null_key | F.col(k).isNull()
        key_value = F.when(~has_null_key, F.concat_ws("|", *[F.col(k).cast("string") for k in keys]))
        long_rows = F.count_if(F.length(text_col) > limit) if text_col else F.lit(0).cast("long")
        groups = df.groupBy(key_value.alias("_key")).agg(F.count(F.lit(1)).alias("_n"), long_rows.alias("_long"))
        key_text = F.coalesce(F.col("_key"), F.lit(""))
        checks = F.array(
            F.when(F.col("_key").isNotNull() & (F.col("_n") > 1), F.struct(F.lit("duplicate_key").alias("check"), F.lit("").alias("column_name"), F.col("_n").alias("n_rows"))),
            F.when(F.col("_key").isNull(), F.struct(F.lit("null_key").alias("check"), F.lit("").alias("column_name"), F.col("_n").alias("n_rows"))),
            F.when(F.col("_long") > 0, F.struct(F.lit("too_long").alias("check"), F.lit(text_col or "").alias("column_name"), F.col("_long").alias("n_rows"))),
        )
        found = groups.select(key_text.alias("_kv"), F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("v"))
        parts.append(
            found.select(
                F.lit(table).alias("table_name"),
                F.col("v.check").alias("check"),
                F.when(F.col("v.check") == "null_key", F.lit("")).otherwise(F.col("_kv")).alias("key_value"),
                F.col("v.column_name").alias("column_name"),
                F.col("v.n_rows").cast("long").alias("n_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per child table, key column and key value: ``orphan`` (no parent) or ``blocked`` (parent exists)."""
    parents = {
        "mid": read_table(spark, tables_dir, "movies").select(F.col("mid").alias("_pk")).distinct(),
        "member_id": read_table(spark, tables_dir, "members").select(F.col("member_id").alias("_pk")).distinct(),
    }
    parts = []
    for child in ("reviews", "movie_guests"):
        df = read_table(spark, tables_dir, child)
        for fk in ("mid", "member_id"):
            counts = df.filter(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows"))
            parent = parents[fk].withColumn("_found", F.lit(True))
            joined = counts.join(parent, counts["key_value"] == parent["_pk"], "left")
            parts.append(
                joined.select(
                    F.when(F.col("_found"), F.lit("blocked")).otherwise(F.lit("orphan")).alias("kind"),
                    F.lit(child).alias("child_table"),
                    F.lit(fk).alias("fk_column"),
                    F.col("key_value").cast("long").alias("key_value"),
                    "n_rows",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TIME_UNITS = ("day", "month", "year")


def partition_by_time(spark: SparkSession, tables_dir: str, unit: str = "month", location: str | None = None, name: str | None = None) -> DataFrame:
    """Loads purchases into a table partitioned by the ``unit`` (day, month, year) of ``create_ts``.

    The table is created if absent (a second create is harmless) and loaded; a filter on
    the partition column reads only the matching partition folders.
    """
    if unit not in TIME_UNITS:
        raise ValueError("unit must be day, month or year")
    part = f"part_{unit}"
    purchases = read_table(spark, tables_dir, "movie_guests").withColumn(part, F.to_date(F.date_trunc(unit, "create_ts")))
    name = name or unique_name("purchases_by_" + unit)
    location = location or work_dir(spark, "partition_by_time")
    create_table_if_absent(spark, name, purchases.schema, location, [part])
    purchases.select(*spark.table(name).columns).hint("rebalance", F.col(part)).write.insertInto(name, overwrite=True)
    return spark.table(name).select("mid", "member_id", "create_ts", "quantity", part)


def partition_by_range(
    spark: SparkSession, tables_dir: str, start: int = 0, end: int = 1000, interval: int = 100,
    location: str | None = None, name: str | None = None,
) -> DataFrame:
    """Loads reviews into a table partitioned by integer ranges of ``member_id``.

    ``range_start = start + floor((member_id - start) / interval) * interval`` inside
    ``[start, end)``; other rows share one out-of-range (null) partition.
    """
    if interval <= 0:
        raise ValueError("interval must be positive")
    member = F.col("member_id")
    bucket = F.when(
        (member >= start) & (member < end),
        F.lit(start) + F.floor((member - F.lit(start)) / F.lit(interval)).cast("long") * F.lit(interval),
    ).cast("long")
    reviews = read_table(spark, tables_dir, "reviews").withColumn("range_start", bucket)
    name = name or unique_name("reviews_by_member_range")
    location = location or work_dir(spark, "partition_by_range")
    create_table_if_absent(spark, name, reviews.schema, location, ["range_start"])
    reviews.select(*spark.table(name).columns).hint("rebalance", F.col("range_start")).write.insertInto(name, overwrite=True)
    return spark.table(name).select("review_id", "review", "rating", "mid", "member_id", "range_start")


def write_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes movies as ``;``-separated CSV with a header and returns the written data lines."""
    target = out_dir or work_dir(spark, "write_csv")
    movies = read_table(spark, tables_dir, "movies")
    files.write_delimited(movies, target, sep=";")
    header = ";".join(movies.columns)
    return spark.read.text(target).filter(F.col("value") != header).select(F.col("value").alias("line"))


REVIEW_JSON_SCHEMA = "review_id bigint, review string, rating int, mid bigint, member_id bigint"


def write_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes reviews as JSON lines keeping nulls, and returns the lines parsed back."""
    target = out_dir or work_dir(spark, "write_json")
    files.write_json_lines(read_table(spark, tables_dir, "reviews"), target)
    lines = spark.read.text(target)
    parsed = F.from_json("value", REVIEW_JSON_SCHEMA)
    return lines.select(parsed.alias("r"), F.size(F.json_object_keys("value")).alias("key_count")).select("r.*", "key_count")


PURCHASE_SCHEMA = "mid bigint, member_id bigint, create_ts timestamp_ntz, quantity int"


def export_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exports purchases as gzip CSV with a header and returns the export read back."""
    target = out_dir or work_dir(spark, "export_table")
    files.export_table(read_table(spark, tables_dir, "movie_guests"), target)
    return files.read_delimited(spark, target, PURCHASE_SCHEMA)


def describe_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The movies table's columns with types in order, and its row count."""
    return describe(spark, read_table(spark, tables_dir, "movies"))


def copy_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies the members table into another database as an independent table."""
    base = work_dir(spark, "copy_table")
    source_db, dest_db = unique_name("source_db"), unique_name("copy_db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{source_db}` LOCATION '{base}/{source_db}'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{dest_db}` LOCATION '{base}/{dest_db}'")
    source = f"{source_db}.members"
    read_table(spark, tables_dir, "members").write.format("parquet").option("path", f"{base}/source").saveAsTable(source)
    return copy_catalog_table(spark, source, f"{dest_db}.members", f"{base}/copy")


REVIEW_DECLARED = "mid bigint, review_id bigint, rating int, review_lang string"


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews conformed to a declared column list: missing columns null, extras dropped."""
    return conform(read_table(spark, tables_dir, "reviews"), REVIEW_DECLARED, match=True)



# Reference SQL (DuckDB) stating what the jobs above return, over the tables as views.

RATING_REVENUE_SQL = """
WITH m AS (SELECT DISTINCT ON (mid) mid, title, price FROM movies),
r AS (SELECT mid, avg(rating) AS avg_rating FROM reviews GROUP BY mid),
g AS (SELECT mid, sum(quantity) AS q FROM movie_guests GROUP BY mid)
SELECT m.mid, m.title, r.avg_rating, CAST(g.q * m.price AS DECIMAL(23,0)) AS revenue
FROM m JOIN r USING (mid) JOIN g USING (mid)
"""

TOP_MOVIES_SQL = """
WITH m AS (SELECT DISTINCT ON (mid) mid, title, price FROM movies),
g AS (SELECT mid, sum(quantity) AS q FROM movie_guests GROUP BY mid),
rev AS (SELECT m.mid, m.title, CAST(g.q * m.price AS DECIMAL(23,0)) AS revenue FROM m JOIN g USING (mid)
        WHERE g.q IS NOT NULL AND m.price IS NOT NULL)
SELECT row_number() OVER (ORDER BY revenue DESC, mid) AS rank, mid, title, revenue
FROM rev ORDER BY revenue DESC, mid LIMIT 10
"""

MEMBER_PURCHASE_SQL = """
WITH m AS (SELECT DISTINCT ON (mid) mid, price FROM movies),
p AS (SELECT g.*, m.price FROM movie_guests g LEFT JOIN m USING (mid)),
a AS (SELECT member_id, count(*) AS purchases, coalesce(sum(quantity), 0) AS total_quantity,
             coalesce(sum(CAST(quantity AS DECIMAL(20,0)) * price), 0) AS spend,
             count(DISTINCT mid) AS movies, min(create_ts) AS first_ts, max(create_ts) AS last_ts
      FROM p GROUP BY member_id)
SELECT mb.member_id, mb.member_name, coalesce(a.purchases, 0) AS purchases,
       coalesce(a.total_quantity, 0) AS total_quantity, CAST(coalesce(a.spend, 0) AS DECIMAL(23,0)) AS spend,
       coalesce(a.movies, 0) AS movies, a.first_ts, a.last_ts
FROM members mb LEFT JOIN a USING (member_id)
"""

GROUP_VALUES_SQL = """
SELECT mid, list(rating ORDER BY rating ASC NULLS LAST) AS ratings, count(*) AS n_reviews
FROM reviews GROUP BY mid
"""

COGROUP_SQL = """
WITH r AS (SELECT member_id, list(review_id ORDER BY review_id) AS review_ids FROM reviews GROUP BY member_id),
g AS (SELECT member_id, list(mid ORDER BY mid) AS purchased_mids FROM movie_guests GROUP BY member_id)
SELECT member_id, coalesce(r.review_ids, []) AS review_ids, coalesce(g.purchased_mids, []) AS purchased_mids
FROM r FULL OUTER JOIN g USING (member_id)
"""

FISCAL_DAYS_SQL = """
WITH w AS (SELECT CAST(substr(weekStart, 1, 10) AS DATE) AS s, CAST(substr(weekEnd, 1, 10) AS DATE) AS e,
                  year, week, quarter, period FROM fiscal_weeks),
d AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS business_date, s, year, week, quarter, period
      FROM w WHERE s <= e),
f AS (SELECT business_date, year AS fiscal_year, week AS fiscal_week, quarter AS fiscal_quarter, period AS fiscal_period
      FROM d QUALIFY row_number() OVER (PARTITION BY business_date ORDER BY s, year, week) = 1)
"""

FISCAL_LOOKUP_SQL = FISCAL_DAYS_SQL + """
SELECT g.mid, g.member_id, g.create_ts, g.quantity, CAST(g.create_ts AS DATE) AS business_date,
       f.fiscal_year, f.fiscal_week, f.fiscal_quarter, f.fiscal_period
FROM movie_guests g LEFT JOIN f ON f.business_date = CAST(g.create_ts AS DATE)
"""

LOOKBACK_SQL = """
SELECT mid, member_id, create_ts, quantity, DATE '2026-06-23' AS first_date, DATE '2026-06-29' AS last_date
FROM movie_guests WHERE CAST(create_ts AS DATE) BETWEEN DATE '2026-06-23' AND DATE '2026-06-29'
"""

DAYS_BETWEEN_SQL = """
SELECT member_id, min(create_ts) AS first_ts, max(create_ts) AS last_ts,
       CAST(floor(epoch_us(max(create_ts) - min(create_ts)) / 86400000000) AS INTEGER) AS days
FROM movie_guests WHERE create_ts IS NOT NULL GROUP BY member_id
"""

DATE_SPINE_SQL = """
WITH s AS (SELECT member_id, CAST(min(create_ts) AS DATE) AS f, CAST(max(create_ts) AS DATE) AS l
           FROM movie_guests WHERE create_ts IS NOT NULL GROUP BY member_id)
SELECT member_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM s
"""

GENERATE_RANGE_SQL = """
SELECT mid, member_id, quantity, CAST(unnest(range(0, quantity)) AS BIGINT) AS i
FROM movie_guests WHERE quantity > 0
"""

AUDIT_KEYS_SQL = """
SELECT 'movies' AS table_name, 'duplicate_key' AS "check", CAST(mid AS VARCHAR) AS key_value, '' AS column_name, count(*) AS n_rows
FROM movies WHERE mid IS NOT NULL GROUP BY mid HAVING count(*) > 1
UNION ALL SELECT 'members', 'duplicate_key', CAST(member_id AS VARCHAR), '', count(*) FROM members
  WHERE member_id IS NOT NULL GROUP BY member_id HAVING count(*) > 1
UNION ALL SELECT 'reviews', 'duplicate_key', CAST(review_id AS VARCHAR), '', count(*) FROM reviews
  WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1
UNION ALL SELECT 'movie_guests', 'duplicate_key', CAST(mid AS VARCHAR) || '|' || CAST(member_id AS VARCHAR), '', count(*)
  FROM movie_guests WHERE mid IS NOT NULL AND member_id IS NOT NULL GROUP BY mid, member_id HAVING count(*) > 1
UNION ALL SELECT 'movies', 'null_key', '', '', count(*) FROM movies WHERE mid IS NULL HAVING count(*) > 0
UNION ALL SELECT 'members', 'null_key', '', '', count(*) FROM members WHERE member_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'reviews', 'null_key', '', '', count(*) FROM reviews WHERE review_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'movie_guests', 'null_key', '', '', count(*) FROM movie_guests
  WHERE mid IS NULL OR member_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'movies', 'too_long', coalesce(CAST(mid AS VARCHAR), ''), 'title', count(*) FROM movies
  WHERE length(title) > 45 GROUP BY mid
UNION ALL SELECT 'members', 'too_long', coalesce(CAST(member_id AS VARCHAR), ''), 'member_name', count(*) FROM members
  WHERE length(member_name) > 45 GROUP BY member_id
UNION ALL SELECT 'reviews', 'too_long', coalesce(CAST(review_id AS VARCHAR), ''), 'review', count(*) FROM reviews
  WHERE length(review) > 45 GROUP BY review_id
"""

AUDIT_FOREIGN_KEYS_SQL = """
WITH c AS (
  SELECT 'reviews' AS child_table, 'mid' AS fk_column, mid AS key_value FROM reviews
  UNION ALL SELECT 'reviews', 'member_id', member_id FROM reviews
  UNION ALL SELECT 'movie_guests', 'mid', mid FROM movie_guests
  UNION ALL SELECT 'movie_guests', 'member_id', member_id FROM movie_guests),
n AS (SELECT child_table, fk_column, key_value, count(*) AS n_rows FROM c WHERE key_value IS NOT NULL
      GROUP BY ALL)
SELECT CASE WHEN (fk_column = 'mid' AND key_value IN (SELECT mid FROM movies))
              OR (fk_column = 'member_id' AND key_value IN (SELECT member_id FROM members))
            THEN 'blocked' ELSE 'orphan' END AS kind,
       child_table, fk_column, key_value, n_rows
FROM n
"""

PARTITION_BY_TIME_SQL = """
SELECT mid, member_id, create_ts, quantity, CAST(date_trunc('month', create_ts) AS DATE) AS part_month FROM movie_guests
"""

PARTITION_BY_RANGE_SQL = """
SELECT review_id, review, rating, mid, member_id,
       CASE WHEN member_id >= 0 AND member_id < 1000 THEN CAST(floor(member_id / 100) * 100 AS BIGINT) END AS range_start
FROM reviews
"""

WRITE_CSV_SQL = """
SELECT concat_ws(';', coalesce(CAST(mid AS VARCHAR), ''),
       CASE WHEN title IS NULL THEN ''
            WHEN title LIKE '%;%' OR title LIKE '%"%' OR title LIKE '%' || chr(10) || '%' OR title LIKE '%' || chr(13) || '%'
            THEN '"' || replace(title, '"', '""') || '"' ELSE title END,
       coalesce(CAST(CAST(price AS BIGINT) AS VARCHAR), '')) AS line
FROM movies
"""

WRITE_JSON_SQL = "SELECT review_id, review, rating, mid, member_id, 5 AS key_count FROM reviews"

EXPORT_TABLE_SQL = "SELECT mid, member_id, create_ts, quantity FROM movie_guests"

DESCRIBE_TABLE_SQL = """
SELECT * FROM (VALUES (1, 'mid', 'bigint', true), (2, 'title', 'string', true), (3, 'price', 'decimal(2,0)', true))
  AS t(ordinal, column_name, data_type, nullable), (SELECT count(*) AS row_count FROM movies)
"""

COPY_TABLE_SQL = "SELECT member_id, member_name FROM members"

CONFORM_COLUMNS_SQL = "SELECT mid, review_id, rating, CAST(NULL AS VARCHAR) AS review_lang FROM reviews"
