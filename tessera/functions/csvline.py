"""Splitting one CSV line held in a string column into its fields, on the JVM.

The dialect is the common one for dropped files: comma separated, a field may be
enclosed in double quotes with a doubled quote standing for one, and spaces before a
field (and so before an opening quote) are skipped.  Text after a closing quote is kept
literally, and an opening quote with no closing one runs to the end of the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, matched on the line with a comma put in front: the comma, skipped spaces,
# then either a quoted body (with doubled quotes and an optional literal tail after the
# closing quote) or a plain run.  Every match starts with its comma, so empty fields are
# never zero-length matches; possessive quantifiers keep long fields from recursing.
_FIELD = r', *+("(?:[^"]++|"")*+(?:"[^,]*+)?|[^,]*+)'
# The same without skipping spaces: only a field whose first character is a quote is quoted.
_FIELD_EXACT = r',("(?:[^"]++|"")*+(?:"[^,]*+)?|[^,]*+)'
_QUOTED_BODY = r'^"((?:[^"]++|"")*+)'
_QUOTED_TAIL = r'^"(?:[^"]++|"")*+"(.*)$'


def _unquote(field: Column) -> Column:
    body = F.replace(F.regexp_extract(field, _QUOTED_BODY, 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(field, _QUOTED_TAIL, 1)
    return F.when(field.startswith('"'), F.concat(body, tail)).otherwise(field)


def split_csv_line(line: Column, skip_leading_spaces: bool = True) -> Column:
    """Array of the unquoted fields of ``line``; an empty line gives one empty field.

    With ``skip_leading_spaces`` false, spaces are part of the field and a field is quoted
    only when its very first character is a double quote.
    """
    pattern = _FIELD if skip_leading_spaces else _FIELD_EXACT
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(pattern), 1), _unquote)


def is_blank(line: Column) -> Column:
    """True for an empty line or one holding only white space."""
    return F.coalesce(line.rlike(r"^\s*$"), F.lit(True))
