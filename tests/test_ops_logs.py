"""Error kinds and the hourly timeline of job logs."""

from __future__ import annotations

import os
from datetime import UTC, datetime

import pytest

from tessera.operators.logs import error_signatures, hourly_timeline
from tessera.plans import logs
from tests.oracle import assert_matches

CASES = [
    (logs.log_error_signatures, logs.LOG_ERROR_SIGNATURES_SQL),
    (logs.ops_hourly_timeline, logs.OPS_HOURLY_TIMELINE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    assert_matches(job(spark, folder), sql, folder)


# Made-up log lines: an impossible date, a level in the message only, a traceback and a blank line.
LINES = [
    ("a.log", "2026-03-08 02:30:00 [ERROR] : <load.run> : 120 bad rows in part 7"),
    ("a.log", "2026-03-08 03:10:00 [ERROR] : <load.run> : 5 bad rows in part 12"),
    ("b.log", "2026-03-07 23:00:00 [ERROR] : <load.run> : 5  bad rows in part 12"),
    ("b.log", "2026-11-01 01:30:00 [CRITICAL] : <load.run> : 5 bad rows in part 12"),
    ("b.log", "2026-02-30 01:30:00 [ERROR] : <load.run> : 5 bad rows in part 12"),
    ("b.log", "2026-03-08 05:00:00 [INFO] : <load.run> : [ERROR] 5 bad rows in part 12"),
    ("b.log", "Traceback (most recent call last): ERROR"),
    ("b.log", ""),
]


def test_errors_are_grouped_by_text_without_numbers(spark):
    found = error_signatures(spark.createDataFrame(LINES, "log_file string, line string")).collect()
    rows = {(r.level, r.signature): (r.source, r.lines, r.log_files, str(r.first_seen)) for r in found}
    assert rows == {
        ("ERROR", "# bad rows in part #"): ("load.run", 2, 1, "2026-03-08 02:30:00"),
        ("ERROR", "#  bad rows in part #"): ("load.run", 1, 1, "2026-03-07 23:00:00"),
        ("CRITICAL", "# bad rows in part #"): ("load.run", 1, 1, "2026-11-01 01:30:00"),
    }


def test_hours_follow_both_zones(spark):
    lines = spark.createDataFrame(LINES, "log_file string, line string")
    times = [(datetime(2026, 3, 8, 7, 59, tzinfo=UTC),), (datetime(2026, 7, 1, 12, tzinfo=UTC),)]
    records = spark.createDataFrame(times, "timestamp timestamp")
    found = hourly_timeline(lines, records, "America/Toronto", "America/Vancouver").collect()
    rows = {str(r.report_hour)[:13]: (r.log_lines, r.problem_lines, r.bus_messages) for r in found}
    assert rows == {
        "2026-03-07 20": (1, 1, 0),
        "2026-03-07 23": (2, 2, 1),  # 02:30 does not exist in Toronto and counts as 03:30
        "2026-03-08 01": (1, 0, 0),
        "2026-10-31 22": (1, 1, 0),  # the first 01:30 of two
        "2026-07-01 05": (0, 0, 1),
    }
