"""Jobs that run a caller's own functions over tables (Arrow-batched Python)."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tessera.operators.udfs import flat_map, keep_where, map_column
from tessera.sources.tables import read_table


def purchase_size(quantity: pd.Series) -> pd.Series:
    """A caller's labelling rule for purchase quantities (single, few, bulk or unknown)."""
    labels = pd.Series("unknown", index=quantity.index, dtype="object")
    labels[quantity == 1] = "single"
    labels[(quantity > 1) & (quantity < 5)] = "few"
    labels[quantity >= 5] = "bulk"
    return labels


def has_quantity(quantity: pd.Series) -> pd.Series:
    """A caller's predicate: the purchase has a positive quantity."""
    return quantity.fillna(0) > 0


def udf_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases with a caller-defined size label, kept when the caller's predicate holds."""
    purchases = read_table(spark, tables_dir, "movie_guests")
    labelled = map_column(purchases, purchase_size, ["quantity"], "size_label", "string")
    return keep_where(labelled, has_quantity, ["quantity"])


_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")


def sentences(min_words: int):
    """A caller's parameterised splitter: the sentences of a document with at least ``min_words`` words."""

    def split(row: dict):
        text = row["text"] or ""
        n = 0
        for sentence in _SENTENCE_END.split(text):
            words = len(sentence.split())
            if words >= min_words:
                n += 1
                yield {"doc_id": row["doc_id"], "sentence_no": n, "words": words, "sentence": sentence.strip()}

    return split


def udtf_flat_map(spark: SparkSession, tables_dir: str, min_words: int = 5) -> DataFrame:
    """Every sentence of at least ``min_words`` words of every document, one row each."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return flat_map(docs, sentences(min_words), "doc_id bigint, sentence_no int, words int, sentence string")


# Reference SQL (DuckDB) for the caller functions used by ``udf_map``.

UDF_MAP_SQL = """
SELECT mid, member_id, create_ts, quantity,
       CASE WHEN quantity = 1 THEN 'single' WHEN quantity > 1 AND quantity < 5 THEN 'few'
            WHEN quantity >= 5 THEN 'bulk' ELSE 'unknown' END AS size_label
FROM movie_guests WHERE coalesce(quantity, 0) > 0
"""
