"""Joins against the platform's dimensions: store locations and the fiscal calendar.

Both dimensions are small, and Spark broadcasts them by their size in bytes: the fact side is
then not shuffled, and a hot store or a hot date cannot skew the join.
"""

from __future__ import annotations

import zoneinfo
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import wall_time_in_zone
from tessera.session import scalar


def valid_zone_names(spark: SparkSession) -> DataFrame:
    """One row per IANA time-zone name known to the tz database (``zone``)."""
    return spark.createDataFrame([(z,) for z in sorted(zoneinfo.available_timezones())], "zone string")


def store_dimension(spark: SparkSession, stores: DataFrame) -> DataFrame:
    """Stores keyed by ``store_number`` with ``brand``, trimmed ``tz`` and ``zone_ok``.

    ``tz`` is null when empty; ``zone_ok`` tells whether it names a real IANA zone, so
    later conversions never see an invalid zone.
    """
    tz = F.nullif(F.regexp_replace(F.col("tz"), r"^\s+|\s+$", ""), F.lit(""))
    dim = stores.select("store_number", "brand", tz.alias("tz"))
    zones = valid_zone_names(spark)
    return dim.join(zones, dim["tz"] == zones["zone"], "left").select(
        "store_number", "brand", "tz", F.col("zone").isNotNull().alias("zone_ok")
    )


def attach_stores(spark: SparkSession, facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Left-joins the store dimension on ``store_number``; unknown stores keep nulls."""
    return facts.join(store_dimension(spark, stores), "store_number", "left")


def local_wall_time(ts: Column) -> Column:
    """Wall time at ``ts`` in the attached store zone; null without a valid zone."""
    return F.when(F.col("zone_ok"), wall_time_in_zone(ts, F.col("tz")))


def fiscal_days(weeks: DataFrame) -> DataFrame:
    """The fiscal calendar as one row per day (``business_date`` and four fiscal columns).

    A week holds the days from ``weekStart`` to ``weekEnd`` (their first ten characters),
    both included.  When revised weeks overlap, the earliest ``weekStart`` wins, then the
    lowest ``(year, week)``.  The calendar is small (a row per day), so ranking it needs
    only a tiny shuffle.
    """
    start = F.try_to_date(F.substring("weekStart", 1, 10), "yyyy-MM-dd")
    end = F.try_to_date(F.substring("weekEnd", 1, 10), "yyyy-MM-dd")
    days = weeks.select(
        F.explode(F.sequence(start, F.greatest(start, end))).alias("business_date"),
        start.alias("week_start"),
        F.col("year").alias("fiscal_year"),
        F.col("week").alias("fiscal_week"),
        F.col("quarter").alias("fiscal_quarter"),
        F.col("period").alias("fiscal_period"),
    ).filter(F.col("business_date") <= end)
    first = Window.partitionBy("business_date").orderBy("week_start", "fiscal_year", "fiscal_week")
    return (
        days.withColumn("_n", F.row_number().over(first))
        .filter("_n = 1")
        .drop("_n", "week_start")
    )


FISCAL_COLUMNS = ("fiscal_year", "fiscal_week", "fiscal_quarter", "fiscal_period")


def attach_fiscal(facts: DataFrame, date_col: Column, weeks: DataFrame, keep: Sequence[str] = FISCAL_COLUMNS) -> DataFrame:
    """Left-joins the fiscal attributes of ``date_col``'s day; days outside any week get nulls."""
    cal = fiscal_days(weeks).select("business_date", *keep).withColumnRenamed("business_date", "_fd")
    return facts.join(cal, date_col == F.col("_fd"), "left").drop("_fd")


class CalendarGap(ValueError):
    """Raised in strict mode when a day of the range lies in no fiscal week."""


def fiscal_calendar_range(weeks: DataFrame, first, last, strict: bool = False) -> DataFrame:
    """One row per day from ``first`` to ``last`` inclusive with its fiscal attributes.

    Days in no week get null attributes, or raise ``CalendarGap`` when ``strict``.
    """
    spark = weeks.sparkSession
    span = spark.range(1).select(
        F.explode(
            F.when(F.lit(first) <= F.lit(last), F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).otherwise(
                F.array().cast("array<date>")
            )
        ).alias("business_date")
    )
    days = attach_fiscal(span, F.col("business_date"), weeks).select("business_date", *FISCAL_COLUMNS)
    if strict:
        missing = scalar(days, F.count_if(F.col("fiscal_year").isNull()))
        if missing:
            raise CalendarGap(f"{missing} days between {first} and {last} lie in no fiscal week")
    return days


def cogroup_lists(
    left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str, left_out: str, right_out: str
) -> DataFrame:
    """Per key, the sorted list of each side's values; a side with no rows gives an empty list.

    Each side is reduced to one row per key before the join, so the join is one-to-one.
    """
    a = left.groupBy(key).agg(F.sort_array(F.collect_list(left_value)).alias(left_out))
    b = right.groupBy(key).agg(F.sort_array(F.collect_list(right_value)).alias(right_out))
    empty = F.array().cast("array<bigint>")
    return a.join(b, key, "full_outer").select(
        key, F.coalesce(left_out, empty).alias(left_out), F.coalesce(right_out, empty).alias(right_out)
    )
