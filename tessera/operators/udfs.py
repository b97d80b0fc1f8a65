"""Running a caller's Python code over tables, batched through Arrow.

Prefer Column expressions: they stay on the JVM.  When the logic is opaque Python, these
helpers run it on pandas batches (``pandas_udf`` / ``mapInPandas``), never row by row
through pickling, and the work stays partitioned like the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StructType

# Input rows that ``flat_map`` turns into dicts at a time, and output rows that it passes on.
ROWS_AT_ONCE = 1_000


def map_column(df: DataFrame, fn: Callable[..., pd.Series], inputs: Sequence[str], out: str, return_type: DataType | str) -> DataFrame:
    """Adds ``out = fn(*input_series)``, a one-to-one function of pandas Series."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(out, udf(*[F.col(c) for c in inputs]))


def keep_where(df: DataFrame, predicate: Callable[..., pd.Series], inputs: Sequence[str]) -> DataFrame:
    """Rows for which ``predicate(*input_series)`` is true."""
    udf = F.pandas_udf(predicate, BooleanType())
    return df.filter(udf(*[F.col(c) for c in inputs]))


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: StructType | str) -> DataFrame:
    """Zero or more output rows per input row from ``fn(row_as_dict)``, run on Arrow batches.

    Rows are passed on a few at a time, so memory follows neither the number of rows in a
    batch nor the number that one row yields.
    """

    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    names = struct.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = (batch.iloc[at : at + ROWS_AT_ONCE] for at in range(0, len(batch), ROWS_AT_ONCE))
            produced = (out for part in parts for row in part.to_dict("records") for out in fn(row))
            while found := list(islice(produced, ROWS_AT_ONCE)):
                yield pd.DataFrame.from_records(found, columns=names)

    return df.mapInPandas(run, struct)
