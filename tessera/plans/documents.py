"""Jobs over document texts (``documents``): word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import count_line, tokens
from tessera.session import work_dir
from tessera.sinks.files import write_text
from tessera.sources.tables import read_table


def count_words(lines: DataFrame, text: str = "value") -> DataFrame:
    """Occurrences of every token over all lines, with the ``'word: count'`` line.

    Tokens are counted map-side first, so a very common word costs one partial count per
    task, never one row per occurrence in the shuffle.
    """
    words = lines.select(F.explode(tokens(F.col(text))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("word", "count", count_line(F.col("word"), F.col("count")).alias("line"))


def word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts every token over all document texts and writes the ``'word: count'`` lines.

    The texts are split into lines first (a token never spans a line break), the counts
    are written as text files, and the result is returned.
    """
    docs = read_table(spark, tables_dir, "documents")
    lines = docs.select(F.explode(F.split(F.col("text"), r"\r?\n|\r")).alias("value"))
    target = out_dir or work_dir(spark, "word_count")
    write_text(count_words(lines), "line", target)
    written = spark.read.text(target)
    return written.select(
        F.substring_index("value", ": ", 1).alias("word"),
        F.substring_index("value", ": ", -1).cast("long").alias("count"),
        F.col("value").alias("line"),
    )


# Reference SQL (DuckDB) for the word count.

WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count, word || ': ' || CAST(count(*) AS VARCHAR) AS line
FROM (SELECT unnest(regexp_extract_all(text, '[\p{L}\p{N}_'']+')) AS word FROM documents)
GROUP BY word
"""
