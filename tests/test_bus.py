"""Bus-record, streaming and word-count jobs against reference SQL on the test tables."""

from __future__ import annotations

import os

import pytest


def _reference_roundtrip(record):
    """The declared fields of one order event as the canonical JSON text, in plain Python."""
    import json
    import re

    text = record["value"].decode("utf-8", "replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    if isinstance(obj.get("event_id"), str):
        out["event_id"] = obj["event_id"]
    if isinstance(obj.get("store_number"), int) and not isinstance(obj.get("store_number"), bool):
        out["store_number"] = obj["store_number"]
    raw = re.search(r'"amount"\s*:\s*(-?[0-9][0-9.eE+-]*)', text)
    if raw:
        out["amount"] = raw.group(1)
    elif isinstance(obj.get("amount"), str):
        out["amount"] = obj["amount"]
    if isinstance(obj.get("lines"), list):
        out["lines"] = [
            {k: v for k, v in (("sku", x.get("sku")), ("qty", x.get("qty"))) if v is not None}
            for x in obj["lines"]
        ]
    return json.dumps(out, separators=(",", ":"), ensure_ascii=False)


def test_merge_maps_matches_plain_python(spark, data_root):
    import json

    import pyarrow.parquet as pq

    from tessera.plans import operations

    folder = os.path.join(data_root, "odd")
    want = {}
    for r in pq.read_table(os.path.join(folder, "bucket_notices.parquet")).to_pylist():
        try:
            payload = json.loads(r["data"].decode("utf-8"))
        except ValueError:
            payload = None
        fields = {k: v if isinstance(v, str) else json.dumps(v) for k, v in payload.items() if v is not None} if isinstance(payload, dict) else {}
        fields.update(dict(r["attributes"] or []))
        want[r["message_id"]] = fields
    got = {r.message_id: {k: v for k, v in r.fields.items() if v is not None} for r in operations.merge_maps(spark, folder).collect()}
    assert got == want
