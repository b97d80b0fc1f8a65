"""Store dimension lookups (``store_locations``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store dimension as brand and time-zone lookups under their aliased names.

    Values are passed through uncleaned; cleaning belongs to the jobs that join them.
    """
    stores = read_table(spark, tables_dir, "store_locations")
    return stores.select(
        F.col("locationId").alias("location_id"),
        F.col("brand").alias("brand_short"),
        "store_number",
        "tz_short",
        "tz",
    )


# Reference SQL (DuckDB) for the lookup above.

SCAN_TABLE_SQL = """
SELECT locationId AS location_id, brand AS brand_short, store_number, tz_short, tz FROM store_locations
"""
