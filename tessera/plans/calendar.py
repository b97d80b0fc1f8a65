"""Fiscal calendar jobs (``fiscal_weeks``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.joins import fiscal_calendar_range as calendar_range
from tessera.sources.tables import read_table

DEFAULT_FIRST = dt.date(2026, 1, 1)
DEFAULT_LAST = dt.date(2026, 6, 30)


def fiscal_calendar_range(
    spark: SparkSession, tables_dir: str, first: dt.date = DEFAULT_FIRST, last: dt.date = DEFAULT_LAST
) -> DataFrame:
    """One row per day from ``first`` to ``last`` with the fiscal attributes of its week."""
    return calendar_range(read_table(spark, tables_dir, "fiscal_weeks"), first, last)


# Reference SQL (DuckDB) for the job above with its default dates.

FISCAL_CALENDAR_RANGE_SQL = """
WITH w AS (SELECT CAST(substr(weekStart, 1, 10) AS DATE) AS s, CAST(substr(weekEnd, 1, 10) AS DATE) AS e,
                  year, week, quarter, period FROM fiscal_weeks),
d AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS business_date, s, year, week, quarter, period
      FROM w WHERE s <= e),
f AS (SELECT business_date, year AS fiscal_year, week AS fiscal_week, quarter AS fiscal_quarter, period AS fiscal_period
      FROM d QUALIFY row_number() OVER (PARTITION BY business_date ORDER BY s, year, week) = 1),
span AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS business_date)
SELECT span.business_date, f.fiscal_year, f.fiscal_week, f.fiscal_quarter, f.fiscal_period
FROM span LEFT JOIN f USING (business_date)
"""
