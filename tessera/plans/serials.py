"""Serial-number ("German tank") population estimates over order keys (``orders``).

A sample of serials gives the estimate ``m + (m - k) / k`` from its largest serial ``m``
and its size ``k``.  Each sample is first reduced to ``(m, k)``; pools of samples combine
those pairs (max of ``m``, sum of ``k``), so no serial is ever shuffled twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.aggregates import estimate_population as per_group_estimate
from tessera.operators.aggregates import serial_estimate
from tessera.session import checkpoint_base
from tessera.sources.tables import read_table


def estimate_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order priority (null its own group): largest order key, rows, and the estimate."""
    orders = read_table(spark, tables_dir, "orders")
    return per_group_estimate(orders, "o_orderpriority", "o_orderkey").select(
        "o_orderpriority", "m", "k", "estimate"
    )


def pool_estimates(samples: DataFrame, sample: str, serial: str) -> DataFrame:
    """Estimates for every non-empty union of samples, with their mean and median.

    Samples are numbered 0..n-1 in code-point order; pool ``p`` (1 .. 2^n - 1) holds the
    samples whose bit is set in ``p``.  Each pool is expanded to its members and joined
    to the per-sample ``(m, k)`` on the sample number (an equi-join).
    """
    spark = samples.sparkSession
    checkpoint_base(spark)
    stats = samples.filter(F.col(sample).isNotNull()).groupBy(sample).agg(
        F.max(serial).alias("m"), F.count(F.lit(1)).alias("k")
    )
    indexed = stats.withColumn("_i", (F.rank().over(Window.orderBy(sample)) - 1).cast("int")).checkpoint(eager=True)
    n = indexed.count()
    members = spark.range(1, 2**n).select(
        F.col("id").alias("pool_id"),
        F.explode(F.expr(f"filter(sequence(0, {max(n - 1, 0)}), i -> ((id >> i) & 1) = 1)")).alias("_i"),
    )
    pools = (
        members.join(indexed, "_i")
        .groupBy("pool_id")
        .agg(
            F.array_join(F.sort_array(F.collect_list(sample)), "+").alias("pool"),
            F.count(F.lit(1)).cast("int").alias("n_samples"),
            F.max("m").cast("long").alias("m"),
            F.sum("k").cast("long").alias("k"),
        )
        .withColumn("estimate", serial_estimate(F.col("m"), F.col("k")))
    )
    pools = pools.checkpoint(eager=True)
    summary = pools.agg(F.avg("estimate").alias("mean"), F.median("estimate").alias("median")).first()
    return pools.select(
        "pool",
        "n_samples",
        "m",
        "k",
        "estimate",
        F.lit(summary["mean"]).cast("double").alias("mean_estimate"),
        F.lit(summary["median"]).cast("double").alias("median_estimate"),
    )


def pooled_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pool estimates over the order-status samples of ``orders``."""
    return pool_estimates(read_table(spark, tables_dir, "orders"), "o_orderstatus", "o_orderkey")


# Reference SQL (DuckDB) for the jobs above.

ESTIMATE_POPULATION_SQL = """
SELECT o_orderpriority, max(o_orderkey) AS m, count(*) AS k,
       max(o_orderkey) + (max(o_orderkey) - count(*)) / count(*) AS estimate
FROM orders GROUP BY o_orderpriority
"""

POOLED_ESTIMATES_SQL = """
WITH s AS (SELECT o_orderstatus AS st, max(o_orderkey) AS m, count(*) AS k,
                  row_number() OVER (ORDER BY o_orderstatus) - 1 AS i
           FROM orders WHERE o_orderstatus IS NOT NULL GROUP BY o_orderstatus),
n AS (SELECT count(*) AS n FROM s),
p AS (SELECT unnest(range(1, CAST(pow(2, n) AS BIGINT))) AS pool_id FROM n),
e AS (SELECT string_agg(st, '+' ORDER BY st) AS pool, CAST(count(*) AS INTEGER) AS n_samples,
             max(m) AS m, CAST(sum(k) AS BIGINT) AS k
      FROM p JOIN s ON ((pool_id >> i) & 1) = 1 GROUP BY pool_id)
SELECT pool, n_samples, m, k, m + (m - k) / k AS estimate,
       avg(m + (m - k) / k) OVER () AS mean_estimate, median(m + (m - k) / k) OVER () AS median_estimate
FROM e
"""
