"""A plain-Python reading of the order drops, used as an independent reference in tests.

Lines are split with the standard library's CSV reader (spaces after a comma skipped),
so the Spark parser is checked against a separate implementation.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import defaultdict

import pyarrow.parquet as pq

COLUMNS = ("brand", "customer_id", "order_id", "order_date", "channel_id", "ORDER_SUBTOTAL_BEFORE_DDDCT")
_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
_DATE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?")


def load_feed(folder: str) -> list[tuple[str, int, str]]:
    t = pq.read_table(f"{folder}/order_feed.parquet").to_pydict()
    return list(zip(t["file_path"], t["line_number"], t["line"]))


def split(line: str) -> list[str]:
    return next(csv.reader([line], skipinitialspace=True)) if line != "" else [""]


def as_int(s):
    return int(s) if s is not None and _INT.fullmatch(s) else None


def as_dec(s):
    return float(s) if s is not None and _DEC.fullmatch(s) else None


def as_time(s):
    m = _DATE.fullmatch(s) if s is not None else None
    if not m:
        return None
    parts = [int(x) if x else 0 for x in m.groups()]
    try:
        return dt.datetime(*parts)
    except ValueError:
        return None


def parse(rows, ascii_only: bool = False) -> list[dict]:
    """Every line with kind (header / blank / data), its fields named by the file's header."""
    prepared = []
    for fp, ln, line in rows:
        text = line.encode("ascii", "ignore").decode() if ascii_only else line
        blank = text.strip() == ""
        fields = None if blank else split(text)
        header = (not blank) and len(fields) == 6 and sorted(fields) == sorted(COLUMNS)
        prepared.append((fp, ln, line, text, blank, fields, header))
    first_header = {}
    for fp, ln, _line, _text, _blank, fields, header in prepared:
        if header and (fp not in first_header or ln < first_header[fp][0]):
            first_header[fp] = (ln, fields)
    out = []
    for fp, ln, line, _text, blank, fields, header in prepared:
        order = first_header.get(fp, (None, list(COLUMNS)))[1]
        rec = {"file_path": fp, "line_number": ln, "line": line, "blank": blank, "header": header}
        rec["n_fields"] = 0 if blank else len(fields)
        for c in COLUMNS:
            i = order.index(c)
            rec[c] = fields[i] if fields is not None and i < len(fields) else None
        rec["cust"] = as_int(rec["customer_id"])
        rec["oid"] = as_int(rec["order_id"])
        rec["chan"] = as_int(rec["channel_id"])
        rec["ts"] = as_time(rec["order_date"])
        rec["sub"] = as_dec(rec["ORDER_SUBTOTAL_BEFORE_DDDCT"])
        out.append(rec)
    return out


def is_data(r) -> bool:
    return not r["header"] and not r["blank"]


def is_valid(r) -> bool:
    return is_data(r) and r["n_fields"] == 6 and None not in (r["cust"], r["oid"], r["chan"], r["ts"], r["sub"])


def line_kind(r) -> str:
    if r["header"]:
        return "header"
    if r["blank"]:
        return "blank"
    if r["n_fields"] != 6:
        return "wrong_field_count"
    if None in (r["cust"], r["oid"], r["chan"]):
        return "bad_integer"
    if r["ts"] is None:
        return "bad_date"
    if r["sub"] is None:
        return "bad_amount"
    return "good"


def fiscal_days(folder: str) -> dict:
    t = pq.read_table(f"{folder}/fiscal_weeks.parquet").to_pylist()
    best = {}
    for w in t:
        s = dt.date.fromisoformat(w["weekStart"][:10])
        e = dt.date.fromisoformat(w["weekEnd"][:10])
        d = s
        while d <= e:
            key = (s, w["year"], w["week"])
            if d not in best or key < best[d][0]:
                best[d] = (key, w)
            d += dt.timedelta(days=1)
    return {d: w for d, (_, w) in best.items()}


def grouped(records, key):
    out = defaultdict(list)
    for r in records:
        out[key(r)].append(r)
    return out
