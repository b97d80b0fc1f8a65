"""Adding expensive derived columns so that each is computed once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Adds column ``name = expr`` evaluated exactly once per row.

    A plain ``withColumn`` lets the optimizer copy ``expr`` into every filter pushed below
    it, so a JSON parse or a regex split would run again for each predicate.  Producing
    the column from a one-element generator (``inline``) keeps filters on it above the
    point where it is computed.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))
