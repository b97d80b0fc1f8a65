"""Job-log triage: problem lines, suppression rules, per-file digests and run summaries.

Log lines look like ``yyyy-MM-dd HH:mm:ss [LEVEL] : <module.function> : message``;
tracebacks and blank lines carry no prefix.  All matching is JVM string functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import convert_wall_time, parse_wall_time, wall_time_in_zone

# Words that mark a line as a problem, matched anywhere and case-sensitively.
PROBLEM_WORDS = ("ERROR", "WARNING", "CRITICAL")
LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")
_RECORD = r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) \[(DEBUG|INFO|WARNING|ERROR|CRITICAL)\] : "


def is_problem_line(line: Column) -> Column:
    """True when the line mentions ERROR, WARNING or CRITICAL anywhere (case-sensitive)."""
    check = F.lit(False)
    for word in PROBLEM_WORDS:
        check = check | line.contains(word)
    return check


def parse_rules(rules: Sequence[str]) -> list[list[str]]:
    """Suppression rules as lists of terms: comma-separated, empty terms and rules dropped."""
    parsed = [[t for t in rule.split(",") if t != ""] for rule in rules]
    return [terms for terms in parsed if terms]


def is_suppressed(line: Column, rules: Sequence[str]) -> Column:
    """True when the line contains every term of at least one rule."""
    check = F.lit(False)
    for terms in parse_rules(rules):
        every = F.lit(True)
        for term in terms:
            every = every & line.contains(term)
        check = check | every
    return check


def job_name(log_file: Column) -> Column:
    """The file name after the last ``/``, cut before its last ``_``."""
    name = F.substring_index(log_file, "/", -1)
    return F.when(name.contains("_"), F.regexp_extract(name, r"^(.*)_[^_]*$", 1)).otherwise(name)


def alert_digest(lines: DataFrame, rules: Sequence[str] = (), whole_message: bool = False) -> DataFrame:
    """One chat alert per log file quoting its remaining problem lines in line order.

    Lines are filtered and suppressed before grouping, so only problem lines travel in
    the shuffle; each file's alert is assembled from its own lines only.  With
    ``whole_message`` the rules are tested against each finished alert instead, and a
    matching alert is dropped whole.
    """
    line_rules = () if whole_message else rules
    kept = lines.filter(is_problem_line(F.col("line")) & ~is_suppressed(F.col("line"), line_rules))
    grouped = kept.groupBy("log_file").agg(
        F.sort_array(F.collect_list(F.struct("line_number", "line"))).alias("_lines"),
    )
    quoted = F.array_join(F.transform("_lines", lambda s: F.concat(F.lit("\n>"), s["line"])), "")
    job = job_name(F.col("log_file"))
    digests = grouped.select(
        "log_file",
        job.alias("job"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.concat(F.lit("*`["), job, F.lit("]`*"), quoted).alias("message"),
    )
    return digests.filter(~is_suppressed(F.col("message"), rules)) if whole_message else digests


def run_summary(lines: DataFrame) -> DataFrame:
    """Per log file: first and last record time, duration, line counts per level, and status."""
    level = F.regexp_extract("line", _RECORD, 2)
    stamp = F.when(F.col("line").rlike(_RECORD), parse_wall_time(F.regexp_extract("line", _RECORD, 1)))
    counts = [F.count_if(F.col("_level") == lvl).alias(f"{lvl.lower()}_lines") for lvl in LEVELS]
    summary = (
        lines.select("log_file", stamp.alias("_ts"), level.alias("_level"))
        .groupBy("log_file")
        .agg(F.min("_ts").alias("started"), F.max("_ts").alias("ended"), F.count(F.lit(1)).alias("lines"), *counts)
    )
    status = (
        F.when((F.col("error_lines") > 0) | (F.col("critical_lines") > 0), F.lit("failed"))
        .when(F.col("warning_lines") > 0, F.lit("warning"))
        .otherwise(F.lit("ok"))
    )
    duration = F.timestamp_diff("SECOND", F.col("started"), F.col("ended"))
    return summary.select(
        "log_file",
        job_name(F.col("log_file")).alias("job"),
        "started",
        "ended",
        duration.cast("long").alias("duration_seconds"),
        "lines",
        *[f"{lvl.lower()}_lines" for lvl in LEVELS],
        status.alias("status"),
    )


def error_signatures(lines: DataFrame) -> DataFrame:
    """How often each kind of error occurs, in how many log files, and when first and last.

    Errors are records of level ERROR or CRITICAL that name their source.  They are of one
    kind if their messages differ only in numbers, each of which the signature gives as ``#``.
    """
    pattern = r"^(.{19}) \[(ERROR|CRITICAL)\] : <([^>]*)> : ([\s\S]*)$"
    stamp, level, source, message = (F.regexp_extract("line", pattern, n) for n in range(1, 5))
    found = lines.where(F.col("line").rlike(pattern)).select(
        level.alias("level"),
        source.alias("source"),
        F.regexp_replace(message, "[0-9]+", "#").alias("signature"),
        "log_file",
        F.when(F.length(stamp) == 19, parse_wall_time(stamp)).alias("logged_at"),
    )
    # Counted for each file first, so that one very common error does not meet in one task.
    by_file = (
        found.where("logged_at IS NOT NULL")
        .groupBy("level", "source", "signature", "log_file")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("logged_at").alias("first"), F.max("logged_at").alias("last"))
    )
    return by_file.groupBy("level", "source", "signature").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("log_files"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def hourly_timeline(lines: DataFrame, records: DataFrame, log_zone: str, report_zone: str) -> DataFrame:
    """Log lines, problems among them and bus messages for each hour of ``report_zone``.

    ``lines`` are written in the wall time of ``log_zone``: one that occurs twice means the
    first occurrence, and one that the zone skips moves forward by the gap.
    """
    written = F.when(F.col("line").rlike(_RECORD), parse_wall_time(F.regexp_extract("line", _RECORD, 1)))
    problem = F.regexp_extract("line", _RECORD, 2).isin("ERROR", "CRITICAL")
    logged = lines.select(
        convert_wall_time(written, log_zone, report_zone).alias("at"),
        F.lit(1).alias("log"),
        problem.cast("int").alias("problem"),
        F.lit(0).alias("message"),
    )
    arrived = records.select(
        wall_time_in_zone(F.col("timestamp"), F.lit(report_zone)).alias("at"),
        F.lit(0).alias("log"),
        F.lit(0).alias("problem"),
        F.lit(1).alias("message"),
    )
    hour = F.make_timestamp_ntz(*[part("at") for part in (F.year, F.month, F.day, F.hour)], F.lit(0), F.lit(0))
    return (
        logged.union(arrived)
        .where("at IS NOT NULL")
        .groupBy(hour.alias("report_hour"))
        .agg(
            F.sum("log").alias("log_lines"),
            F.sum("problem").alias("problem_lines"),
            F.sum("message").alias("bus_messages"),
        )
    )


def problem_lines(lines: DataFrame, rules: Sequence[str] = ()) -> DataFrame:
    """Problem lines (ERROR, WARNING or CRITICAL anywhere) not matched by a suppression rule,
    with the record fields split out where the line has the standard prefix."""
    kept = lines.filter(is_problem_line(F.col("line")) & ~is_suppressed(F.col("line"), rules))
    record = F.col("line").rlike(_RECORD)
    fields = r"^(\S+ \S+) \[([A-Z]+)\] : <([^>]*)> : (.*)$"
    return kept.select(
        "log_file",
        "line_number",
        "line",
        F.when(record, parse_wall_time(F.regexp_extract("line", _RECORD, 1))).alias("logged_at"),
        F.when(record, F.regexp_extract("line", _RECORD, 2)).alias("level"),
        F.when(record, F.nullif(F.regexp_extract("line", fields, 3), F.lit(""))).alias("origin"),
        F.when(record, F.regexp_extract("line", fields, 4)).alias("message"),
    )
