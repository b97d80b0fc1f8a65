"""Order CSV drops held as lines (``file_path, line_number, line``), parsed header-aware.

Files come from many point-of-sale exporters.  Most start with a header naming the six
order columns; some name them in another order and their data lines follow that order;
some have no header and use the standard order.  Parsing therefore needs, for every
line, the header of its own file: the first header of each file is pulled out, and those
in another than the standard order are joined back on ``file_path``.  Adaptive execution
broadcasts them when they are few and splits a hot file otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.csvline import is_blank, split_csv_line
from tessera.functions.dates import parse_wall_time
from tessera.operators.columns import add_once

# The declared order columns, in their standard order.
ORDER_COLUMNS = (
    "brand",
    "customer_id",
    "order_id",
    "order_date",
    "channel_id",
    "ORDER_SUBTOTAL_BEFORE_DDDCT",
)
SUBTOTAL = "ORDER_SUBTOTAL_BEFORE_DDDCT"

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _standard_order() -> Column:
    return F.array(*[F.lit(c) for c in ORDER_COLUMNS])


def is_header_fields(fields: Column) -> Column:
    """True when ``fields`` are exactly the six order column names, in any order."""
    return (F.size(fields) == len(ORDER_COLUMNS)) & (
        F.array_sort(fields) == F.array_sort(_standard_order())
    )


def may_be_header(line: Column) -> Column:
    """Cheap pre-check on the raw text: a header line mentions every column name."""
    check = F.lit(True)
    for name in ORDER_COLUMNS:
        check = check & line.contains(name)
    return check


def ascii_text(text: Column) -> Column:
    """The text without its non-ASCII characters."""
    return F.regexp_replace(text, r"[^\x00-\x7F]", "")


def parse_integer(text: Column) -> Column:
    """A whole number written in decimal digits, else null."""
    return F.when(text.rlike(_INTEGER), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """A plain decimal number (digits with an optional point and sign), else null."""
    return F.when(text.rlike(_DECIMAL), text.cast("double"))


def parse_order_time(text: Column) -> Column:
    """``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` naming a real wall time, as timestamp_ntz."""
    return parse_wall_time(text)


def order_fields(feed: DataFrame, ascii_only: bool = False) -> DataFrame:
    """Every line of the feed with its fields named by its file's header.

    Output columns: ``file_path, line_number, line, n_fields, is_header, is_blank`` and
    the six order columns as text (null where the line has no such field).  With
    ``ascii_only`` non-ASCII characters are removed from each line before parsing.
    """
    text = ascii_text(F.col("line")) if ascii_only else F.col("line")
    raw = feed.select("file_path", "line_number", "line", is_blank(text).alias("is_blank"), text.alias("_text"))
    lines = add_once(raw, "fields", split_csv_line(F.col("_text"))).withColumn(
        "is_header", may_be_header(F.col("_text")) & is_header_fields(F.col("fields"))
    )

    headers = (
        lines.filter("is_header")
        .groupBy("file_path")
        .agg(F.min_by("fields", "line_number").alias("header"))
        .where(F.col("header") != _standard_order())
    )
    order = F.coalesce(F.col("header"), _standard_order())
    named = [
        F.get(F.col("fields"), (F.array_position(order, c) - 1).cast("int")).alias(c) for c in ORDER_COLUMNS
    ]
    return lines.join(headers, "file_path", "left").select(
        "file_path",
        "line_number",
        "line",
        F.when(F.col("is_blank"), F.lit(0)).otherwise(F.size("fields")).alias("n_fields"),
        "is_header",
        "is_blank",
        *named,
    )


def typed_order_columns(fields: DataFrame) -> DataFrame:
    """Adds typed candidates of the order columns: ``*_int``, ``order_ts`` and ``subtotal``."""
    return fields.select(
        "*",
        parse_integer(F.col("customer_id")).alias("customer_id_int"),
        parse_integer(F.col("order_id")).alias("order_id_int"),
        parse_integer(F.col("channel_id")).alias("channel_id_int"),
        parse_order_time(F.col("order_date")).alias("order_ts"),
        parse_decimal(F.col(SUBTOTAL)).alias("subtotal"),
    )


def is_data_line() -> Column:
    """A line that is neither a header nor blank."""
    return ~F.col("is_header") & ~F.col("is_blank")


def is_valid_order() -> Column:
    """Six fields, integer ids and channel, a real order time and a decimal subtotal."""
    return (
        is_data_line()
        & (F.col("n_fields") == len(ORDER_COLUMNS))
        & F.col("customer_id_int").isNotNull()
        & F.col("order_id_int").isNotNull()
        & F.col("channel_id_int").isNotNull()
        & F.col("order_ts").isNotNull()
        & F.col("subtotal").isNotNull()
    )


def parsed_orders(feed: DataFrame, ascii_only: bool = False) -> DataFrame:
    """Header-aware fields plus their typed candidates, for every line of the feed."""
    return typed_order_columns(order_fields(feed, ascii_only=ascii_only))
