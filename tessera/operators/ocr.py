"""OCR result tables: word-level TSV, character boxes and orientation reports to typed rows.

Each input row holds one OCR output text (``doc_id`` plus the text).  Outputs are split
into lines and fields with JVM string functions; numbers are read with ``try_cast``, so a
bad value becomes null instead of failing the job, and ``-1`` stays a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of word-level OCR output, in order; the last (text) may be missing.
WORD_COLUMNS = (
    "level", "page_num", "block_num", "par_num", "line_num", "word_num",
    "left", "top", "width", "height", "conf", "text",
)
# Columns of character-box output, in order.
BOX_COLUMNS = ("char", "left", "bottom", "right", "top", "page")
# Orientation report keys and the typed field each fills.
ORIENTATION_FIELDS = (
    ("Page number", "page_num", "int"),
    ("Orientation in degrees", "orientation", "int"),
    ("Rotate", "rotate", "int"),
    ("Orientation confidence", "orientation_conf", "double"),
    ("Script", "script", "string"),
    ("Script confidence", "script_conf", "double"),
)


def _lines(outputs: DataFrame, key: str, text: str) -> DataFrame:
    # A plain "\n" is split much faster than a pattern.
    plain = F.replace(F.col(text), F.lit("\r\n"), F.lit("\n"))
    return outputs.select(key, F.posexplode(F.split(plain, "\n")).alias("line_no", "line"))


def word_rows(outputs: DataFrame, key: str = "doc_id", text: str = "tsv") -> DataFrame:
    """One typed row per data line of tab-separated word output (the header line skipped)."""
    lines = _lines(outputs, key, text).filter((F.col("line_no") > 0) & (F.col("line") != ""))
    fields = F.split(F.col("line"), "\t")
    typed = []
    for i, name in enumerate(WORD_COLUMNS):
        value = F.get(fields, i)
        if name == "text":
            typed.append(value.alias(name))
        elif name == "conf":
            typed.append(value.try_cast("double").alias(name))
        else:
            typed.append(value.try_cast("int").alias(name))
    return lines.select(key, F.col("line_no").alias("row_no"), *typed)


def char_boxes(outputs: DataFrame, key: str = "doc_id", text: str = "boxes") -> DataFrame:
    """One row per box line: the character and its left, bottom, right, top and page."""
    lines = _lines(outputs, key, text).filter(F.col("line") != "")
    fields = F.split(F.col("line"), " ")
    cols = [F.get(fields, 0).alias("char")] + [
        F.get(fields, i).try_cast("int").alias(name) for i, name in enumerate(BOX_COLUMNS) if i > 0
    ]
    return lines.select(key, F.col("line_no").alias("row_no"), *cols)


def page_orientation(outputs: DataFrame, key: str = "doc_id", text: str = "osd") -> DataFrame:
    """Six typed fields per orientation report; missing or invalid values are null."""
    cols = []
    for label, name, kind in ORIENTATION_FIELDS:
        raw = F.regexp_extract(F.col(text), r"(?m)^" + label + r": *(.*?) *$", 1)
        value = F.nullif(raw, F.lit(""))
        cols.append((value if kind == "string" else value.try_cast(kind)).alias(name))
    return outputs.select(key, *cols)
