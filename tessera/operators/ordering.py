"""Sorting, ranking, top-k and gap-free id assignment without a single-partition window.

A global row number or rank is computed in three distributed steps:

1. range-partition the rows by the sort key, so that every partition holds a contiguous
   slice of the order and equal keys share a partition, and record that slice number;
2. checkpoint the result to the shared folder, which fixes the slices for good;
3. count the rows of each slice (one small row per slice), turn the counts into start
   offsets, and add each row's position within its slice.

Only step 3's per-slice counts reach a window without a partition key, and they have one
row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_base


# Rows that one slice of a global order holds at most, on average.
SLICE_ROWS = 1_000_000


def slice_count(df: DataFrame) -> int:
    """Into how many range slices to sort ``df``: it grows with the rows."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.count() // SLICE_ROWS + 1)


def _sliced(df: DataFrame, order: Sequence[Column], slices: int | None) -> DataFrame:
    checkpoint_base(df.sparkSession)
    n = slices or slice_count(df)
    return df.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)


def global_positions(
    df: DataFrame, order: Sequence[Column], out: str = "rank", ties: str = "row_number", slices: int | None = None
) -> DataFrame:
    """Adds ``out``, the 1-based position of each row in ``order`` over the whole frame.

    ``ties='row_number'`` numbers rows consecutively (``order`` should be total);
    ``ties='rank'`` gives tied rows the same rank, 1 plus the number of rows before them.
    """
    sliced = _sliced(df, order, slices)
    counts = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_slice", (F.sum("_n").over(Window.orderBy("_slice")) - F.col("_n")).alias("_offset")
    )
    within = Window.partitionBy("_slice").orderBy(*order)
    local = F.row_number().over(within) if ties == "row_number" else F.rank().over(within)
    return (
        sliced.join(offsets, "_slice")
        .withColumn(out, (F.col("_offset") + local).cast("long"))
        .drop("_slice", "_offset")
    )


def global_ranks(
    df: DataFrame, column: str, descending: bool = False, out: str = "rank", slices: int | None = None
) -> DataFrame:
    """Adds ``out``, 1 plus the number of rows before a row's value of ``column``.

    Only the distinct values are sorted, each with its number of rows, and their ranks are
    joined back; so a value that very many rows share needs no task of its own.
    """
    order = [F.col(column).desc() if descending else F.col(column).asc()]
    values = _sliced(df.groupBy(column).agg(F.count(F.lit(1)).alias("_n")), order, slices)
    sizes = values.groupBy("_slice").agg(F.sum("_n").alias("_rows"))
    offsets = sizes.select(
        "_slice", (F.sum("_rows").over(Window.orderBy("_slice")) - F.col("_rows")).alias("_offset")
    )
    before = F.sum("_n").over(Window.partitionBy("_slice").orderBy(*order)) - F.col("_n")
    ranks = values.join(offsets, "_slice").select(
        F.col(column).alias("_value"), (F.col("_offset") + before + 1).cast("long").alias(out)
    )
    return df.join(ranks, F.col(column).eqNullSafe(F.col("_value"))).drop("_value")


def top_k(df: DataFrame, order: Sequence[Column], k: int, out: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their position from 1.

    The limit runs as a per-partition top-k and a merge of ``k`` rows per partition, so
    only the ``k`` survivors are ever ranked.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("long"))


def assign_surrogate_keys(new_keys: DataFrame, key: str, start_after: int, out: str = "id") -> DataFrame:
    """Numbers the distinct ``key`` values of ``new_keys`` consecutively after ``start_after``.

    Keys are numbered in ascending order; the result does not depend on partitioning.
    """
    ranked = global_positions(new_keys.select(key).distinct(), [F.col(key).asc()], out="_pos")
    return ranked.select(key, (F.lit(start_after) + F.col("_pos")).cast("long").alias(out))
