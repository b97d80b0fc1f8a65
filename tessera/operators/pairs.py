"""Counting how often two items occur in the same basket, and the best partners of each item."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Items of one basket that a task pairs with as many others at a time.
BLOCK_ITEMS = 1_000


def shared_baskets(rows: DataFrame, basket: str, item: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``a``, ``b`` (a < b) and ``shared``, the number of baskets that hold both items.

    An item counts once a basket; rows without a basket or item are left out.  A large basket
    is dealt into blocks, and each pair of blocks is a join key of its own: its pairs are made
    by many tasks, none of which holds more than two blocks of it.
    """
    held = rows.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna().distinct()
    blocks = (
        held.groupBy("basket")
        .agg(F.count(F.lit(1)).alias("items"))
        .where("items > 1")
        .select("basket", F.ceil(F.col("items") / block_items).cast("int").alias("blocks"))
    )
    own = held.join(blocks, "basket").withColumn("own", F.pmod(F.xxhash64("item"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = own.select("basket", F.col("item").alias("a"), F.col("own").alias("i"), every.alias("j"))
    right = own.select("basket", F.col("item").alias("b"), F.col("own").alias("j"), every.alias("i"))
    pairs = left.join(right, ["basket", "i", "j"]).where("a < b")
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))


def best_partners(pairs: DataFrame, k: int) -> DataFrame:
    """``item``, ``rank``, ``partner`` and ``shared``: the ``k`` partners that share most baskets.

    Ties go to the lower partner.  Spark keeps the first ``k`` of every item in each partition
    before the shuffle, so an item with very many partners sends few of them.
    """
    both = pairs.select(
        F.inline(
            F.array(
                F.struct(F.col("a").alias("item"), F.col("b").alias("partner"), "shared"),
                F.struct(F.col("b").alias("item"), F.col("a").alias("partner"), "shared"),
            )
        )
    )
    order = Window.partitionBy("item").orderBy(F.desc("shared"), "partner")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item", "rank", "partner", "shared"
    )
