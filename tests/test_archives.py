"""Files that are processed once, and kept until what they hold is stored."""

from __future__ import annotations

import json

import pytest
from tessera.plans.notices import rebuild_history
from tessera.session import unique_name
from tessera.sinks.tables import read_upserted


def notice(n: int, **fields: object) -> dict:
    return {"message_id": f"m{n}", "eventTime": f"2026-01-0{n}T10:00:00.123456Z", "size": n} | fields


def test_history_is_replaced_only_when_all_files_are_read(spark, tmp_path):
    archive, history = tmp_path / "archive", f"file:{tmp_path}/history"
    archive.mkdir()
    # Made-up notifications with numbers as text, and values of the wrong kind.
    rows = [notice(1, size="12"), notice(2, contentType=5, objectGeneration="x"), {"message_id": "m3"}]
    (archive / "1.json").write_text(json.dumps(rows, indent=2))
    (archive / "2.json").write_text(json.dumps(notice(4), indent=4))
    files = rebuild_history(spark, str(archive), history)
    assert sorted(f.rsplit("/", 1)[1] for f in files) == ["1.json", "2.json"]
    found = {r.message_id: r for r in read_upserted(spark, history).collect()}
    assert {k: r.size for k, r in found.items()} == {"m1": 12, "m2": 2, "m3": None, "m4": 4}
    assert found["m2"].contentType is None and found["m2"].objectGeneration is None
    assert found["m1"].eventTime.microsecond == 123456

    (archive / "1.json").write_text("[{")
    with pytest.raises(Exception, match="(?i)malformed"):
        rebuild_history(spark, str(archive), history)
    assert read_upserted(spark, history).count() == 4
    (archive / "1.json").write_text(json.dumps([notice(5)]))
    rebuild_history(spark, str(archive), history)
    assert {r.message_id for r in read_upserted(spark, history).collect()} == {"m4", "m5"}
