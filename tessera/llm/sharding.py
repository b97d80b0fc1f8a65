"""Balanced shards by vector bin packing.

Equal texts form a group and travel together.  Groups are gathered into a bounded number of
lots, each with its bytes, tokens and rows; a group too large for one lot has lots of its own,
which are placed together unless they would fill much of a shard.  What is placed together,
largest first, goes to the shard where the dot product of its vector with the shard's residual
capacity is highest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.mixing import word_count
from tessera.llm.staging import staged
from tessera.sources.tables import read_table

SHARDS = 24
# Lots for each shard: more make the shards more even, and the packing step longer.
LOTS_PER_SHARD = 400
# A group stays whole up to this share of a shard's capacity.
WHOLE_SHARE = 0.5
DIMENSIONS = ("bytes", "tokens", "rows")


def pack(vectors: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each row of ``vectors`` (lots by dimensions), placing the largest first."""
    capacity = np.maximum(vectors.sum(0) / shards, 1e-9)
    shares = vectors / capacity
    residual = np.ones((shards, vectors.shape[1]))
    chosen = np.zeros(len(vectors), np.int64)
    for lot in np.argsort(-shares.max(1), kind="stable"):
        chosen[lot] = np.argmax(residual @ shares[lot])
        residual[chosen[lot]] -= shares[lot]
    return chosen


def placed_together(lots: pd.DataFrame, shards: int) -> np.ndarray:
    """A number for each of ``lots`` that those share which must go to one shard.

    ``lots`` is sorted by ``_lot``, the group or 0 for lots of several groups, and ``_piece``.
    """
    sizes = lots[list(DIMENSIONS)].astype(float)
    capacity = np.maximum(sizes.sum() / shards, 1e-9)
    groups = lots.groupby("_lot")["_piece"]
    whole = (sizes.groupby(lots["_lot"]).transform("sum") / capacity).max(axis=1)
    parts = np.maximum(np.ceil(whole / WHOLE_SHARE), 1).astype(int)
    part = groups.cumcount() * parts // groups.transform("size")
    part = part.where(lots["_lot"] != 0, lots["_piece"])
    return lots[["_lot"]].assign(part=part).groupby(["_lot", "part"]).ngroup().to_numpy()


def shard_rows(
    rows: DataFrame, shards: int = SHARDS, lots_per_shard: int = LOTS_PER_SHARD
) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``rows`` has ``doc_id``, the sizes ``bytes`` and ``tokens``, and ``group``, a hash that
    equal texts share.  Rows of a group stay in one shard unless the group holds more than
    half a shard's share of all rows, bytes or tokens; such a group is cut by ``doc_id``.
    The table of lots is bounded by the arguments, whatever the input's size.  An empty table
    gives an empty result; repeated rows each get a slot.
    """
    spark = rows.sparkSession
    rows = staged(rows, "sharding")
    sizes = [F.sum("bytes").alias("bytes"), F.sum("tokens").alias("tokens")]
    sizes.append(F.count(F.lit(1)).alias("rows"))
    total = rows.agg(*sizes).first()
    lots = shards * lots_per_shard
    share = F.greatest(*[F.col(d) / F.lit(float(max(total[d] or 0, 1))) for d in DIMENSIONS])
    heavy = staged(
        rows.groupBy("group")
        .agg(*sizes)
        .select("group", F.ceil(share * lots).cast("int").alias("pieces"))
        .where("pieces > 1"),
        "sharding",
    )
    # Heavy groups have lots of their own, named by the group; all others share the rest.
    placed = rows.join(heavy, "group", "left").select(
        rows["*"],
        F.when(F.col("pieces").isNotNull(), F.col("group")).otherwise(0).alias("_lot"),
        F.when(F.col("pieces").isNotNull(), F.pmod(F.xxhash64("doc_id"), "pieces"))
        .otherwise(F.pmod("group", F.lit(lots)))
        .cast("int")
        .alias("_piece"),
    )
    found = placed.groupBy("_lot", "_piece").agg(*sizes).orderBy("_lot", "_piece").toPandas()
    item = placed_together(found, shards)
    items = found.groupby(item)[list(DIMENSIONS)].sum().to_numpy(np.float64)
    found["shard"] = pack(items, shards)[item]
    found["_first"] = found.groupby("shard")["rows"].cumsum() - found["rows"]
    where = spark.createDataFrame(
        list(found[["_lot", "_piece", "shard", "_first"]].itertuples(index=False, name=None)),
        "_lot long, _piece int, shard int, _first long",
    )
    order = Window.partitionBy("_lot", "_piece").orderBy("doc_id", "group", "bytes")
    return (
        placed.withColumn("_nth", F.row_number().over(order) - 1)
        .join(where, ["_lot", "_piece"])
        .withColumn("slot", F.col("_first") + F.col("_nth"))
        .drop("_lot", "_piece", "_first", "_nth")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, with tokens and rows balanced too.

    A document's size is its UTF-8 bytes (none for null) plus 8.
    """
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("bytes"),
        word_count(F.col("text")).alias("tokens"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    )
    return shard_rows(documents).select(
        "doc_id",
        F.col("bytes").alias("size"),
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )
