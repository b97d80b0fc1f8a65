"""Keyed and global aggregations.  All use partial (map-side) aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_by_key(df: DataFrame, keys: Sequence[str], value: str, out: str = "total") -> DataFrame:
    """Sum and row count per key."""
    return df.groupBy(*keys).agg(F.sum(value).alias(out), F.count(F.lit(1)).alias("n"))


def mean_by_key(df: DataFrame, keys: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """One row per key with the mean of each measure; all means in one aggregation."""
    return df.groupBy(*keys).agg(*[F.avg(expr).alias(name) for name, expr in measures.items()])


def group_values(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """All values per key in one ascending list, duplicates and nulls kept (nulls last).

    ``collect_list`` drops nulls, so each value is wrapped in a struct first; the list of a
    key is as long as its rows, so this suits keys with bounded fan-in such as a movie's
    reviews.
    """
    wrapped = F.sort_array(F.collect_list(F.struct(F.col(value).isNull().alias("missing"), F.col(value).alias("v"))))
    return df.groupBy(key).agg(wrapped.alias("_w")).select(
        key, F.transform("_w", lambda s: s["v"]).alias(out), F.size("_w").cast("long").alias("n_" + out)
    )


def serial_estimate(m: Column, k: Column) -> Column:
    """Serial-number population estimate ``m + (m - k) / k`` from the largest serial and count."""
    return m + (m - k) / k


def estimate_population(df: DataFrame, group: str, serial: str) -> DataFrame:
    """Per group: largest serial ``m``, rows ``k`` and the serial-number estimate."""
    return (
        df.groupBy(group)
        .agg(F.max(serial).alias("m"), F.count(F.lit(1)).alias("k"))
        .withColumn("estimate", serial_estimate(F.col("m"), F.col("k")))
    )


def global_mean(df: DataFrame, value: str, out: str = "mean") -> DataFrame:
    """One-row frame holding the mean of ``value`` over all rows."""
    return df.agg(F.avg(value).alias(out))
