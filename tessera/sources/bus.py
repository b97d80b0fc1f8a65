"""Message-bus records (``topic, partition, offset, key, value, timestamp``) and their JSON values.

Producers write UTF-8 JSON objects, but a topic also carries heartbeats (bare JSON
strings), truncated values and retried copies.  Values are parsed once into a map of
field texts: a JSON object gives a map (numbers keep their digits, nested values keep
their JSON text), anything else gives null, so "is an object" is simply a non-null value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import epoch_text_to_timestamp
from tessera.operators.columns import add_once

ORDERS_TOPIC = "store-orders"
VISITS_TOPIC = "store-visits"

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

LINES_SCHEMA = "array<struct<sku:string,qty:bigint>>"


# Put behind a value to see that it is one whole JSON value; parsers ignore what follows one.
_END, _MARK = "~end", "~"


def whole_value(json_text: Column) -> Column:
    """The text to parse, as an array, for ``only_object``."""
    return F.concat(F.lit("["), json_text, F.lit(f',{{"{_END}": "{_MARK}"}}]'))


def only_object(parsed: Column) -> Column:
    """The object of a ``whole_value`` parsed as an array of structs or maps.

    It is null for anything else: other JSON, broken JSON, or an object with text behind it.
    Structs need the field ``~end``.
    """
    return F.when((F.size(parsed) == 2) & (parsed[1][_END] == _MARK), parsed[0])


def json_kind(json_text: Column, field: str) -> Column:
    """The JSON type of an object's own field, such as STRING; null when it is absent."""
    value = F.try_variant_get(F.try_parse_json(json_text), f'$["{field}"]', "variant")
    return F.schema_of_variant(value)


def number_as_written(json_text: Column, fields: Column, field: str) -> Column:
    """The literal text of an object's own number (``12.50`` stays ``12.50``), or ''.

    JSON parsers normalise numbers (``12.50`` reads back as ``12.5``); this keeps the text
    the producer wrote.  Where the name also occurs in nested objects, the object's own value
    in ``fields`` tells which text it is.
    """
    texts = F.regexp_extract_all(json_text, F.lit(f'"{field}"' + r"\s*:\s*(-?[0-9][0-9.eE+-]*|)"), F.lit(1))
    same = F.filter(texts, lambda text: text.try_cast("double") == fields[field].try_cast("double"))
    own = F.when(json_kind(json_text, field) != "STRING", F.get(same, F.lit(0)))
    return F.coalesce(F.when(F.size(texts) == 1, texts[0]).when(F.size(texts) > 1, own), F.lit(""))


def text_as_written(json_text: Column, fields: Column, field: str) -> Column:
    """A field's text: a string's content, or a number exactly as written; null when absent."""
    literal = number_as_written(json_text, fields, field)
    return F.when(fields[field].isNotNull() & (literal != ""), literal).otherwise(fields[field])


def text_field(json_text: Column, fields: Column, field: str) -> Column:
    """A field's content if it is a JSON string, else null.

    Only text that could also be a number, a truth value or a nested value needs a closer look.
    """
    text = fields[field]
    unclear = text.rlike(r"^(-?[0-9][0-9.eE+-]*$|true$|false$|[\[{])")
    return F.when(~unclear | (json_kind(json_text, field) == "STRING"), text)


def utf8_text(data: Column) -> Column:
    """Bytes decoded as UTF-8, invalid sequences replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(data.cast("string"))


# Top-level fields of an order or visit event, all read as text (a string's content, a
# number's digits, a nested value's JSON).
EVENT_FIELDS = ("event_id", "event_type", "store_number", "customer_id", "ts", "amount", "currency", "lines", "note")
_EVENTS = f"array<struct<{', '.join(f'`{name}`: string' for name in (*EVENT_FIELDS, _END))}>>"


def integer_field(text: Column) -> Column:
    """An integer given as a JSON number or as numeric text; anything else is null."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("long"))


def number_field(text: Column) -> Column:
    """A number given as a JSON number or numeric text; NaN, null and junk are null."""
    return F.when(text.rlike(_NUMBER_TEXT), text.try_cast("double"))


def float_field(text: Column) -> Column:
    """Like ``number_field`` but the text ``NaN`` gives a floating NaN."""
    return F.when(text == "NaN", F.lit(float("nan"))).otherwise(number_field(text))


def decoded(records: DataFrame) -> DataFrame:
    """Adds ``key_text``, ``value_text``, ``j`` (the value's event fields as text) and
    ``is_object`` (whether the value is a JSON object)."""
    texts = records.withColumn("key_text", utf8_text(F.col("key"))).withColumn("value_text", utf8_text(F.col("value")))
    parsed = add_once(texts, "_values", F.from_json(whole_value(F.col("value_text")), _EVENTS))
    found = parsed.withColumn("j", only_object(F.col("_values"))).drop("_values")
    return found.withColumn("is_object", F.col("j").isNotNull())


def order_events(records: DataFrame, topics: tuple[str, ...] | None = (ORDERS_TOPIC,)) -> DataFrame:
    """Records whose value is a JSON object, with the common event fields typed.

    Adds ``event_id, event_type, store_number, customer_id, ts_text, event_ts, amount_text,
    amount, lines_text``.  ``topics`` limits the topics read (None reads all).
    """
    src = records.filter(F.col("value").isNotNull())
    if topics is not None:
        src = src.filter(F.col("topic").isin(*topics))
    j = F.col("j")
    return (
        decoded(src)
        .filter(F.col("is_object"))
        .select(
            "topic",
            "partition",
            "offset",
            "key_text",
            "timestamp",
            text_field(F.col("value_text"), j, "event_id").alias("event_id"),
            j["event_type"].alias("event_type"),
            integer_field(j["store_number"]).alias("store_number"),
            integer_field(j["customer_id"]).alias("customer_id"),
            j["ts"].alias("ts_text"),
            epoch_text_to_timestamp(j["ts"]).alias("event_ts"),
            text_as_written(F.col("value_text"), j, "amount").alias("amount_text"),
            number_field(j["amount"]).alias("amount"),
            j["lines"].alias("lines_text"),
        )
    )
