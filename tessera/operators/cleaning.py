"""Row-wise cleaning and conforming operators: each is one projection or filter."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StructField, StructType

DEFAULT_TAX_RATE = 1.13


def add_tax(df: DataFrame, amount: str, out: str, rate: float = DEFAULT_TAX_RATE) -> DataFrame:
    """Adds ``out = amount * rate``, unrounded."""
    return df.withColumn(out, F.col(amount) * F.lit(rate))


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drops rows with a null in any of ``subset``."""
    return df.na.drop(subset=list(subset))


def flag_present(df: DataFrame, column: str, out: str) -> DataFrame:
    """Adds a boolean ``out`` telling whether ``column`` is known (not null)."""
    return df.withColumn(out, F.col(column).isNotNull())


def scale_round(value: Column, power: int = 6, digits: int = 2) -> Column:
    """``value / 10**power`` rounded to ``digits`` decimals, halves away from zero.

    The decimal value is rounded once, before the division, which is then exact.
    """
    rounded = F.round(value.try_cast("decimal(38,10)"), digits - power)
    return (rounded / F.lit(10**power)).cast("double")


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replaces NaN by null in the floating-point columns (or in ``columns``)."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    chosen = floating if columns is None else set(columns) & floating
    return df.select(
        *[
            F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) if c in chosen else F.col(c)
            for c in df.columns
        ]
    )


def band_by_threshold(value: Column, bar: float = 20.0) -> Column:
    """``'over'`` when ``value > bar``, ``'below'`` when at or below it, null when unknown."""
    return F.when(value > F.lit(bar), F.lit("over")).when(value <= F.lit(bar), F.lit("below"))


# Column types of warehouse field lists, and what they are in Spark.
FIELD_TYPES = {
    "STRING": "string",
    "BYTES": "binary",
    "INTEGER": "bigint",
    "INT64": "bigint",
    "FLOAT": "double",
    "FLOAT64": "double",
    "NUMERIC": "decimal(38,9)",
    "BOOLEAN": "boolean",
    "BOOL": "boolean",
    "DATE": "date",
    "DATETIME": "timestamp_ntz",
    "TIMESTAMP": "timestamp",
}


def field_list_schema(fields: list[dict]) -> StructType:
    """A schema from a list of fields with ``name``, ``type`` and ``mode``.

    ``mode`` is NULLABLE (the default), REQUIRED or REPEATED, an array.  A field of type
    RECORD has its own list under ``fields``.
    """
    columns = []
    for field in fields:
        name, mode = field["type"].upper(), field.get("mode", "NULLABLE").upper()
        record = name in ("RECORD", "STRUCT")
        kind = field_list_schema(field["fields"]) if record else DataType.fromDDL(FIELD_TYPES[name])
        kind = ArrayType(kind) if mode == "REPEATED" else kind
        columns.append(StructField(field["name"], kind, mode != "REQUIRED"))
    return StructType(columns)


def as_struct(declared: StructType | str) -> StructType:
    """A schema given as a ``StructType``, a DDL string or a JSON field list."""
    if isinstance(declared, StructType):
        return declared
    if declared.lstrip().startswith("["):
        return field_list_schema(json.loads(declared))
    return StructType.fromDDL(declared)


def conform_columns(df: DataFrame, declared: StructType | str, match: bool = False) -> DataFrame:
    """Conforms ``df`` to the ``declared`` fields, in declared order.

    Existing columns keep their values; a declared column the input lacks becomes a typed
    null; undeclared input columns are dropped when ``match`` is true and otherwise follow
    in input order.
    """
    declared = as_struct(declared)
    present = set(df.columns)
    out = [
        F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
        for f in declared.fields
    ]
    if not match:
        names = {f.name for f in declared.fields}
        out += [F.col(c) for c in df.columns if c not in names]
    return df.select(*out)


_WHOLE_NUMBER = r"^\s*[+-]?([0-9]+(\.0*)?|\.0+)\s*$"


def coerce_value(value: Column, data_type: DataType, whole_seconds: bool = False) -> Column:
    """Coerces one value to ``data_type`` leaving unreadable values null.

    Integers accept whole numbers written with a decimal point (``'12.0'``); strings are
    stripped of surrounding white space; timestamps keep their microseconds unless
    ``whole_seconds`` truncates them.
    """
    name = data_type.simpleString()
    if name in ("bigint", "int", "smallint", "tinyint"):
        text = value.cast("string")
        return F.when(text.rlike(_WHOLE_NUMBER), F.trim(text).try_cast("decimal(38,0)").try_cast(name))
    if name == "string":
        return F.regexp_replace(value.cast("string"), r"^\s+|\s+$", "")
    if name in ("timestamp", "timestamp_ntz"):
        ts = value.try_cast(data_type)
        return F.date_trunc("second", ts).cast(data_type) if whole_seconds else ts
    return value.try_cast(data_type)


def coerce_to_schema(df: DataFrame, declared: StructType | str, whole_seconds: bool = False) -> DataFrame:
    """Conforms ``df`` to ``declared`` (names matched case-insensitively, declared order,
    missing columns null, extra columns dropped) and coerces every value to its type."""
    declared = as_struct(declared)
    present = {c.lower(): c for c in df.columns}
    return df.select(
        *[
            (
                coerce_value(F.col(present[f.name.lower()]), f.dataType, whole_seconds)
                if f.name.lower() in present
                else F.lit(None)
            )
            .cast(f.dataType)
            .alias(f.name)
            for f in declared.fields
        ]
    )
