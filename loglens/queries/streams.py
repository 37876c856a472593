"""Queries that run the streaming jobs in a scratch folder until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from loglens.queries import sql_parts as sql
from loglens.queries.lines import LEVEL_SUMMARY_SQL
from loglens.queries.text_input import text_shards
from loglens.sources.scratch import create_scratch_folder
from loglens.sources.shards import stream_logs
from loglens.sources.tables import read_interval_list, stream_table
from loglens.streaming.errors import ErrorBursts, WarningErrorPairs
from loglens.streaming.landing import PatternAlerts, RecordIngest
from loglens.streaming.reports import (
    ErrorIntervalRanking,
    IntervalLevelCounts,
    LevelReport,
)
from loglens.streaming.windows import ErrorRateAlerts, MinuteLevelWindows


def stream_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit count and maximum payload length per level from a stream of text shards."""
    folder = create_scratch_folder(spark, "report")
    with text_shards(spark, data_dir) as logs_path:
        return LevelReport(spark, folder).catch_up(stream_logs(spark, logs_path))


STREAM_LEVEL_REPORT_SQL = LEVEL_SUMMARY_SQL


def stream_interval_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and pattern matches per minute of day and level from a stream of text shards."""
    folder = create_scratch_folder(spark, "report")
    job = IntervalLevelCounts(
        spark, folder, read_interval_list(spark, data_dir, "minutes")
    )
    with text_shards(spark, data_dir) as logs_path:
        return job.catch_up(stream_logs(spark, logs_path))


STREAM_INTERVAL_LEVEL_COUNTS_SQL = f"""
SELECT interval_id, level, count(*) AS n, count(*) FILTER (len({sql.instances("payload")}) > 0) AS n_matching
FROM {sql.interval_hits(sql.named_interval_list("minutes"))}
GROUP BY interval_id, level
"""


def stream_error_interval_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ``watch`` intervals by error count from a stream of text shards."""
    folder = create_scratch_folder(spark, "report")
    job = ErrorIntervalRanking(
        spark, folder, read_interval_list(spark, data_dir, "watch")
    )
    with text_shards(spark, data_dir) as logs_path:
        return job.catch_up(stream_logs(spark, logs_path))


STREAM_ERROR_INTERVAL_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, interval_id) AS position, count(*) AS n, interval_id, interval_label
FROM {sql.interval_hits(sql.named_interval_list("watch"), "ERROR")}
GROUP BY interval_id, interval_label
"""


def stream_pattern_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per streamed line that contains both ERROR and the designated pattern."""
    job = PatternAlerts(spark, create_scratch_folder(spark, "pattern-alerts"))
    return job.catch_up(stream_table(spark, data_dir, "log_lines"))


STREAM_PATTERN_ALERTS_SQL = f"""
SELECT source_file, line_no, host, payload, {sql.instances("payload")} AS instances
FROM {sql.parsed_lines(sql.DISTINCT_LINES)} WHERE contains(line, 'ERROR') AND len(instances) > 0
"""


def stream_ingest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid, deduplicated records into the daily table and return its contents."""
    job = RecordIngest(spark, create_scratch_folder(spark, "records"))
    return job.catch_up(stream_table(spark, data_dir, "log_records"))


STREAM_INGEST_RECORDS_SQL = """
SELECT DISTINCT record_id, CAST(ts AS DATE) AS log_date, ts, host, thread, level, logger, message
FROM log_records WHERE ts IS NOT NULL AND level IN ('TRACE', 'DEBUG', 'INFO', 'WARN', 'ERROR')
"""


def stream_minute_level_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed records per minute and level, with a separate count for those over ten minutes late."""
    job = MinuteLevelWindows(spark, create_scratch_folder(spark, "minute-windows"))
    return job.catch_up(stream_table(spark, data_dir, "log_records"))


STREAM_MINUTE_LEVEL_WINDOWS_SQL = """
SELECT date_trunc('minute', ts) AS window_start, level,
       count(*) FILTER (received_at <= ts + INTERVAL 10 MINUTE) AS n_on_time,
       count(*) FILTER (received_at > ts + INTERVAL 10 MINUTE) AS n_late
FROM log_records WHERE ts IS NOT NULL AND level IN ('DEBUG', 'INFO', 'WARN', 'ERROR')
GROUP BY ALL
"""


def stream_error_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute sliding windows in which at least 20% of a host's streamed records are errors."""
    job = ErrorRateAlerts(spark, create_scratch_folder(spark, "rate-alerts"))
    return job.catch_up(stream_table(spark, data_dir, "log_records"))


STREAM_ERROR_RATE_ALERTS_SQL = """
SELECT host, window_start, count(*) AS n, count(*) FILTER (level = 'ERROR') AS n_errors
FROM (SELECT *, date_trunc('minute', ts) - to_minutes(unnest(range(5))) AS window_start
      FROM log_records WHERE host IS NOT NULL AND ts IS NOT NULL)
GROUP BY host, window_start
HAVING n >= 10 AND 5 * n_errors >= n
"""


def stream_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each host's streamed errors into bursts, using a one-minute inactivity gap."""
    job = ErrorBursts(spark, create_scratch_folder(spark, "bursts"))
    return job.catch_up(stream_table(spark, data_dir, "log_records"))


STREAM_ERROR_BURSTS_SQL = f"""
SELECT host, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY host ORDER BY ts) AS burst
      FROM (SELECT *, ts >= lag(ts) OVER (PARTITION BY host ORDER BY ts) + INTERVAL 60 SECOND AS after_pause
            FROM {sql.ERRORS_WITH_HOST_AND_TS}))
GROUP BY host, burst
"""


def stream_warning_error_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed error to warnings from the same thread in the preceding ten seconds."""
    job = WarningErrorPairs(spark, create_scratch_folder(spark, "pairs"))
    return job.catch_up(stream_table(spark, data_dir, "log_records"))


STREAM_WARNING_ERROR_PAIRS_SQL = """
SELECT DISTINCT e.record_id AS error_id, w.record_id AS warning_id, epoch_us(e.ts) - epoch_us(w.ts) AS lead_us
FROM log_records e JOIN log_records w USING (host, thread)
WHERE e.level = 'ERROR' AND w.level = 'WARN' AND w.ts BETWEEN e.ts - INTERVAL 10 SECOND AND e.ts
"""
