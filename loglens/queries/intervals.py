"""Queries that match ``log_lines`` to the interval lists in ``time_intervals``."""

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import interval_stats, reports
from loglens.queries import sql_parts as sql
from loglens.settings import ReportSettings
from loglens.sources.tables import read_interval_list, read_table


def assign_hits_to_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each hit to the first ``watch`` interval that contains it."""
    hits = reports.extract_interval_hits(
        read_table(spark, data_dir, "log_lines"),
        read_interval_list(spark, data_dir, "watch"),
    )
    return hits.select(
        "source_file",
        "line_no",
        "time_us",
        "level",
        "payload",
        "interval_id",
        "interval_label",
    )


ASSIGN_HITS_TO_INTERVALS_SQL = f"""
SELECT source_file, line_no, time_us, level, payload, interval_id, interval_label
FROM {sql.interval_hits(sql.named_interval_list("watch"))}
"""


def interval_payload_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sorted payloads per shift and level in pages of 1,000, since a shift has too many for one row."""
    shifts = read_interval_list(spark, data_dir, "shifts")
    return reports.interval_payload_pages(
        read_table(spark, data_dir, "log_lines"), shifts
    )


INTERVAL_PAYLOAD_PAGES_SQL = f"""
SELECT interval_id, interval_label, level, page, count(*) AS n, list_sort(list(payload)) AS payloads
FROM (SELECT *, (row_number() OVER (PARTITION BY interval_id, level ORDER BY payload) - 1) // 1000 AS page
      FROM {sql.interval_hits(sql.named_interval_list("shifts"))})
GROUP BY interval_id, interval_label, level, page
"""


def ordered_interval_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per ``watch`` interval and level, with row numbers ordered by label and level."""
    lines = read_table(spark, data_dir, "log_lines")
    watch_intervals = read_interval_list(spark, data_dir, "watch")
    counts = reports.interval_level_distribution(
        lines, watch_intervals, ReportSettings(lists=False)
    )
    return reports.add_sort_position(counts, ["interval_label", "level"])


ORDERED_INTERVAL_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY interval_label, level) AS position, interval_id, interval_label, level,
       count(*) AS n
FROM {sql.interval_hits(sql.named_interval_list("watch"))}
GROUP BY interval_id, interval_label, level
"""


def interval_level_spreadsheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot hit counts by level for every interval in every list, including intervals with no hits."""
    lines = read_table(spark, data_dir, "log_lines")
    intervals = read_table(spark, data_dir, "time_intervals")
    return interval_stats.pivot_level_counts(lines, intervals)


INTERVAL_LEVEL_SPREADSHEET_SQL = f"""
SELECT i.list_name, interval_id,
       count(*) FILTER (level = 'DEBUG') AS n_debug, count(*) FILTER (level = 'INFO') AS n_info,
       count(*) FILTER (level = 'WARN') AS n_warn, count(*) FILTER (level = 'ERROR') AS n_error,
       count(*) FILTER (level = 'ERROR') / nullif(count(level), 0) AS error_share
FROM time_intervals i LEFT JOIN {sql.interval_hits("time_intervals")} USING (interval_id)
GROUP BY i.list_name, interval_id
"""


def _assigned_lines_sql(start_operator: str, end_operator: str) -> str:
    return f"""(
        SELECT interval_id, count(*) AS n
        FROM {sql.parsed_lines()} JOIN {sql.first_matching_intervals("time_intervals", start_operator, end_operator)} USING (time_us)
        GROUP BY interval_id)"""


def interval_boundary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each interval's lines for every combination of inclusive and exclusive bounds."""
    lines = read_table(spark, data_dir, "log_lines")
    intervals = read_table(spark, data_dir, "time_intervals")
    return interval_stats.audit_interval_boundaries(lines, intervals)


INTERVAL_BOUNDARY_AUDIT_SQL = f"""
SELECT list_name, interval_id, coalesce(no_end.n, 0) AS n_neither, coalesce(with_start.n, 0) AS n_left,
       coalesce(with_end.n, 0) AS n_right, coalesce(both_ends.n, 0) AS n_both
FROM time_intervals
LEFT JOIN {_assigned_lines_sql("<", "<")} no_end USING (interval_id)
LEFT JOIN {_assigned_lines_sql("<=", "<")} with_start USING (interval_id)
LEFT JOIN {_assigned_lines_sql("<", "<=")} with_end USING (interval_id)
LEFT JOIN {_assigned_lines_sql("<=", "<=")} both_ends USING (interval_id)
"""


def interval_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each interval is valid and how many of its lines are assigned to earlier intervals."""
    lines = read_table(spark, data_dir, "log_lines")
    intervals = read_table(spark, data_dir, "time_intervals")
    return interval_stats.audit_interval_overlaps(lines, intervals)


INTERVAL_OVERLAP_AUDIT_SQL = f"""
WITH inside AS (
    SELECT interval_id, count(*) AS n
    FROM {sql.intervals()} JOIN {sql.parsed_lines()} ON start_us < time_us AND time_us < end_us
    GROUP BY interval_id)
SELECT list_name, interval_id, coalesce(inside.n, 0) AS n_inside, coalesce(assigned.n, 0) AS n_assigned,
       CASE WHEN start_us IS NULL OR end_us IS NULL THEN 'malformed' WHEN start_us >= end_us THEN 'impossible'
            WHEN n_inside = 0 THEN 'quiet' WHEN n_assigned = 0 THEN 'hidden'
            WHEN n_assigned < n_inside THEN 'overlapped' ELSE 'clear' END AS status
FROM {sql.intervals()}
LEFT JOIN inside USING (interval_id)
LEFT JOIN {_assigned_lines_sql("<", "<")} assigned USING (interval_id)
"""


def equal_load_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the day into at most 96 intervals with roughly equal line counts."""
    return interval_stats.equal_load_intervals(read_table(spark, data_dir, "log_lines"))


EQUAL_LOAD_INTERVALS_SQL = f"""
SELECT bucket, min(time_us) AS first_us, max(time_us) AS last_us, count(*) AS n
FROM (SELECT time_us, 96 * (rank() OVER (ORDER BY time_us) - 1) // count(*) OVER () AS bucket
      FROM {sql.parsed_lines()} WHERE time_us IS NOT NULL)
GROUP BY bucket
"""


def daily_top_error_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 10 one-minute intervals by error count."""
    lines = read_table(spark, data_dir, "log_lines")
    minutes = read_interval_list(spark, data_dir, "minutes")
    return interval_stats.daily_top_error_intervals(lines, minutes)


DAILY_TOP_ERROR_INTERVALS_SQL = f"""
SELECT log_date, row_number() OVER (PARTITION BY log_date ORDER BY n DESC, interval_id) AS position,
       interval_id, n, n_hosts
FROM (SELECT {sql.LOG_DATE} AS log_date, interval_id, count(*) AS n, count(DISTINCT host) AS n_hosts
      FROM {sql.interval_hits(sql.named_interval_list("minutes"), "ERROR")} GROUP BY ALL)
WHERE log_date IS NOT NULL
QUALIFY position <= 10
"""


def pattern_count_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total hits and hits matching the designated pattern by file, level and hour, with all subtotals."""
    lines = read_table(spark, data_dir, "log_lines")
    hours = read_interval_list(spark, data_dir, "hours")
    return interval_stats.pattern_count_cube(lines, hours)


PATTERN_COUNT_CUBE_SQL = f"""
SELECT source_file, level, interval_id, count(*) AS n_hits,
       count(*) FILTER (len({sql.instances("payload")}) > 0) AS n_matching
FROM {sql.interval_hits(sql.named_interval_list("hours"))}
GROUP BY CUBE (source_file, level, interval_id)
HAVING count(*) > 0
"""
