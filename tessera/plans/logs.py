"""Jobs over batch job logs (``job_log``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.logs import alert_digest, error_signatures, hourly_timeline, run_summary
from tessera.sources.tables import read_table

# Suppression rules applied by default: the error-budget report of a load that was
# accepted mentions ERROR without being a problem.
DEFAULT_SUPPRESSION_RULES = ("ERROR_BUDGET,accepted",)


def log_alert_digest(spark: SparkSession, tables_dir: str, rules: Sequence[str] = DEFAULT_SUPPRESSION_RULES) -> DataFrame:
    """Per log file, one chat alert quoting its error, warning and critical lines."""
    return alert_digest(read_table(spark, tables_dir, "job_log"), rules)


def job_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: run start, end and duration, line counts per level, and a status."""
    return run_summary(read_table(spark, tables_dir, "job_log"))


def log_error_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of all job logs grouped by what their messages say, numbers aside."""
    return error_signatures(read_table(spark, tables_dir, "job_log"))


def ops_hourly_timeline(
    spark: SparkSession,
    tables_dir: str,
    log_zone: str = "America/Toronto",
    report_zone: str = "America/Vancouver",
) -> DataFrame:
    """Job-log lines and bus arrivals per hour, to match failures with traffic."""
    lines, records = (read_table(spark, tables_dir, name) for name in ("job_log", "bus_records"))
    return hourly_timeline(lines, records, log_zone, report_zone)


# Reference SQL (DuckDB) for the jobs above, with the default suppression rule.

_JOB_SQL = "coalesce(nullif(regexp_extract(regexp_extract(log_file, '[^/]*$'), '^(.*)_[^_]*$', 1), ''), regexp_extract(log_file, '[^/]*$'))"

LOG_ALERT_DIGEST_SQL = f"""
WITH k AS (SELECT * FROM job_log
           WHERE (contains(line, 'ERROR') OR contains(line, 'WARNING') OR contains(line, 'CRITICAL'))
             AND NOT (contains(line, 'ERROR_BUDGET') AND contains(line, 'accepted')))
SELECT log_file, {_JOB_SQL} AS job, count(*) AS n_lines,
       '*`[' || {_JOB_SQL} || ']`*' || string_agg(chr(10) || '>' || line, '' ORDER BY line_number) AS message
FROM k GROUP BY log_file
"""

JOB_RUN_SUMMARY_SQL = f"""
WITH p AS (SELECT log_file, line,
                  regexp_matches(line, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} \\[(DEBUG|INFO|WARNING|ERROR|CRITICAL)\\] : ') AS rec
           FROM job_log),
q AS (SELECT log_file, CASE WHEN rec THEN strptime(substr(line, 1, 19), '%Y-%m-%d %H:%M:%S') END AS ts,
             CASE WHEN rec THEN regexp_extract(line, '^.{{19}} \\[([A-Z]+)\\]', 1) END AS lvl FROM p)
SELECT log_file, {_JOB_SQL} AS job, min(ts) AS started, max(ts) AS ended,
       CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS duration_seconds, count(*) AS lines,
       count_if(lvl = 'DEBUG') AS debug_lines, count_if(lvl = 'INFO') AS info_lines,
       count_if(lvl = 'WARNING') AS warning_lines, count_if(lvl = 'ERROR') AS error_lines,
       count_if(lvl = 'CRITICAL') AS critical_lines,
       CASE WHEN count_if(lvl IN ('ERROR', 'CRITICAL')) > 0 THEN 'failed'
            WHEN count_if(lvl = 'WARNING') > 0 THEN 'warning' ELSE 'ok' END AS status
FROM q GROUP BY log_file
"""

LOG_DIGEST_SQL = f"""
WITH k AS (SELECT * FROM job_log WHERE contains(line, 'ERROR') OR contains(line, 'WARNING') OR contains(line, 'CRITICAL'))
SELECT log_file, {_JOB_SQL} AS job, count(*) AS n_lines,
       '*`[' || {_JOB_SQL} || ']`*' || string_agg(chr(10) || '>' || line, '' ORDER BY line_number) AS message
FROM k GROUP BY log_file
"""

LOG_ERROR_SIGNATURES_SQL = """
WITH p AS (SELECT log_file, try_strptime(substr(line, 1, 19), '%Y-%m-%d %H:%M:%S') AS ts,
                  regexp_extract(line, '^.{19} \\[([A-Z]+)\\] : <', 1) AS level,
                  substr(line, strpos(line, '<') + 1) AS rest
           FROM job_log
           WHERE regexp_matches(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \\[(ERROR|CRITICAL)\\] : <[^>]*> : '))
SELECT level, substr(rest, 1, strpos(rest, '>') - 1) AS source,
       regexp_replace(substr(rest, strpos(rest, '>') + 4), '[0-9]+', '#', 'g') AS signature,
       count(*) AS lines, count(DISTINCT log_file) AS log_files, min(ts) AS first_seen, max(ts) AS last_seen
FROM p WHERE ts IS NOT NULL GROUP BY ALL
"""

OPS_HOURLY_TIMELINE_SQL = """
WITH l AS (SELECT timezone('America/Vancouver', timezone('America/Toronto', try_strptime(substr(line, 1, 19), '%Y-%m-%d %H:%M:%S'))) AS ts,
                  regexp_matches(line, '^.{19} \\[(ERROR|CRITICAL)\\]') AS problem
           FROM job_log
           WHERE regexp_matches(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \\[(DEBUG|INFO|WARNING|ERROR|CRITICAL)\\] : ')),
u AS (SELECT ts, 1 AS log, CAST(problem AS INT) AS problem, 0 AS message FROM l WHERE ts IS NOT NULL
      UNION ALL SELECT timezone('America/Vancouver', CAST("timestamp" AS TIMESTAMPTZ)), 0, 0, 1 FROM bus_records)
SELECT date_trunc('hour', ts) AS report_hour, CAST(sum(log) AS BIGINT) AS log_lines,
       CAST(sum(problem) AS BIGINT) AS problem_lines, CAST(sum(message) AS BIGINT) AS bus_messages
FROM u GROUP BY 1
"""
