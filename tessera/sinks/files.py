"""File outputs: text, delimited text, JSON lines and compressed exports.

Every writer replaces the target folder's earlier content and writes one file per task,
so output size scales with the cluster, never through one writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Timestamp layout that keeps microseconds in delimited text.
MICROS_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_text(df: DataFrame, column: str, path: str) -> None:
    """Writes one line per row from a string column."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def write_delimited(
    df: DataFrame, path: str, sep: str = ",", quote: str = '"', header: bool = True, compression: str | None = None
) -> None:
    """Delimited text with a header; fields are quoted only when they hold the separator,
    the quote or a line break, inner quotes doubled; nulls are empty; spaces are kept."""
    writer = (
        df.write.mode("overwrite")
        .option("sep", sep)
        .option("quote", quote)
        .option("escape", quote)
        .option("header", header)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", MICROS_TIMESTAMP)
        .option("timestampFormat", MICROS_TIMESTAMP + "XXX")
    )
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",", quote: str = '"') -> DataFrame:
    """Reads files written by ``write_delimited`` back under ``schema`` (codec from the extension)."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("quote", quote)
        .option("escape", quote)
        .option("header", True)
        .option("nullValue", "")
        .option("timestampNTZFormat", MICROS_TIMESTAMP)
        .option("timestampFormat", MICROS_TIMESTAMP + "XXX")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """UTF-8 JSON lines, one object per row, null fields written as JSON null."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def export_table(df: DataFrame, path: str) -> None:
    """The whole table as gzip-compressed CSV files with a header."""
    write_delimited(df, path, compression="gzip")
