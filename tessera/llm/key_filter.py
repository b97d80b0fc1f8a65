"""Joins of long texts with a few keys that move only the texts that may match.

A Bloom filter of the keys is tested where a row is read.  Rows that it rules out stay where
they are; the others are joined as usual, so that results are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 12
# Bounds the filter to 16 MB.  With more keys it rules out fewer rows.
MAX_BITS = 1 << 27


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` that may have one of ``keys``, and the others, which certainly have none.

    ``keys`` has one long column, by the name of that in ``rows``.  About one in fifty rows
    without a key counts as one that may have it.
    """
    name = keys.columns[0]
    bits = min(MAX_BITS, 1 << max(10, (BITS_PER_KEY * keys.count()).bit_length()))
    hashed = F.xxhash64(name)
    places = [F.shiftrightunsigned(hashed, by).bitwiseAND(bits - 1) for by in (0, 32)]
    found = (
        keys.select(F.explode(F.array(*places)).alias("place"))
        .groupBy(F.shiftright("place", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 AS int)))").alias("bits"))
        .toArrow()
    )
    words = np.zeros(bits // 64, np.int64)
    words[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    table = pa.table({"_words": pa.ListArray.from_arrays([0, len(words)], words)})
    table = F.broadcast(keys.sparkSession.createDataFrame(table))
    one, two = (
        F.getbit(F.get("_words", F.shiftright(p, 6).cast("int")), p.bitwiseAND(63).cast("int")) == 1
        for p in places
    )
    return rows.join(table, one & two, "left_semi"), rows.join(table, one & two, "left_anti")


def drop_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose value in the one column of ``keys`` is not among them."""
    possible, others = split_by_keys(rows, keys)
    return others.unionByName(possible.join(keys, keys.columns[0], "left_anti"))
