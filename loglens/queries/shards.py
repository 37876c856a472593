"""Queries that convert logs between text shards and stored tables, using a scratch folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import lines
from loglens.operators.arrivals import split_by_time
from loglens.plans.ingest import DailyLevelReport, LogTable, compute_shard_metrics
from loglens.plans.retention import RetainedLog
from loglens.plans.shards import DailyArchive, export_records
from loglens.queries import sql_parts as sql
from loglens.queries.text_input import restore_log_folder
from loglens.sources.scratch import create_scratch_folder, materialize_scratch_table
from loglens.sources.shards import read_logs, read_numbered_logs
from loglens.sources.tables import read_table

RETENTION_CUTOFF = date(2025, 3, 10)


def read_log_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shards restored from ``log_lines``, deriving each line's source metadata from its file path."""
    return read_logs(spark, restore_log_folder(spark, data_dir))


READ_LOG_SHARDS_SQL = f"""
SELECT source_file, {sql.LOG_DATE} AS log_date,
       if(log_date IS NULL, NULL, try_cast(regexp_extract(source_file, {sql.DATED_FILENAME_PATTERN}, 3) AS BIGINT)) AS shard,
       line
FROM log_lines
"""


def number_shard_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the restored shards with line numbers and hosts, converting text logs to a ``log_lines`` table."""
    return read_numbered_logs(spark, restore_log_folder(spark, data_dir))


NUMBER_SHARD_LINES_SQL = """
SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY log_lines.line_no) AS line_no,
       CASE WHEN contains(source_file, '/') THEN split_part(source_file, '/', 1) END AS host, line
FROM log_lines
"""


def format_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each record as text in both the long and short layouts."""
    with_long_line = lines.format_log_lines(
        read_table(spark, data_dir, "log_records"), "long", "long_line"
    )
    return lines.format_log_lines(with_long_line, "short", "short_line").select(
        "record_id", "long_line", "short_line"
    )


_FORMATTED_RECORDS = """(
    SELECT record_id, ts, head || ' ' || concat(logger, ' - ', message) AS long_line,
           head || concat(' - ', message) AS short_line
    FROM (SELECT *, strftime(ts, '%H:%M:%S.%g')
                    || concat(' [', thread, '] ', level, repeat(' ', 5 - length(coalesce(level, '')))) AS head
          FROM log_records))"""

FORMAT_LOG_LINES_SQL = (
    f"SELECT record_id, long_line, short_line FROM {_FORMATTED_RECORDS}"
)


def export_log_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``log_records`` as text shards, rotated daily and at 100 KB, and return per-shard statistics."""
    return export_records(
        read_table(spark, data_dir, "log_records"),
        f"{create_scratch_folder(spark, 'export')}/logs",
    )


EXPORT_LOG_SHARDS_SQL = f"""
SELECT log_date, CAST((through - n_bytes) // 102400 AS BIGINT) AS shard, count(*) AS n_records,
       CAST(sum(n_bytes) AS BIGINT) AS n_bytes, arg_min(record_id, through) AS first_record_id,
       arg_max(record_id, through) AS last_record_id
FROM (SELECT record_id, CAST(ts AS DATE) AS log_date, strlen(long_line) + 1 AS n_bytes,
             sum(n_bytes) OVER (PARTITION BY log_date ORDER BY ts, record_id ROWS UNBOUNDED PRECEDING) AS through
      FROM {_FORMATTED_RECORDS} WHERE ts IS NOT NULL)
GROUP BY 1, 2
"""


def ingest_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``log_lines`` into a date-partitioned table and return the typed rows."""
    logs = LogTable(spark, create_scratch_folder(spark, "log-table"))
    logs.load(read_table(spark, data_dir, "log_lines"))
    return logs.table.read().drop("log_date")


INGEST_LOG_TABLE_SQL = f"""
SELECT source_file, line_no, host, log_date + CAST(field.time AS TIME) AS ts, field.thread, field.level,
       nullif(field.logger, '') AS logger, field.message
FROM (SELECT *, {sql.LOG_DATE} AS log_date,
             regexp_extract(line, {sql.LINE_PATTERN}, ['time', 'thread', 'level', 'logger', 'message']) AS field
      FROM {sql.DISTINCT_LINES} WHERE regexp_matches(line, {sql.LINE_PATTERN}))
WHERE log_date IS NOT NULL
"""


def incremental_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily level report in three loads: earlier arrivals, later ones, and files not in ``shard_files``."""
    # The table cannot be read shard by shard, so compute all shard metrics in one scan and filter them per batch.
    metrics = materialize_scratch_table(
        compute_shard_metrics(read_table(spark, data_dir, "log_lines")), "shard-figures"
    )
    job = DailyLevelReport(spark, create_scratch_folder(spark, "daily-report"))
    for batch in split_by_time(
        read_table(spark, data_dir, "shard_files"), F.col("arrived_at"), parts=2
    ):
        job.load_figures(metrics.join(batch, "source_file", "semi"))
    job.load_figures(metrics)
    return job.report.read()


INCREMENTAL_DAILY_REPORT_SQL = f"""
SELECT {sql.LOG_DATE} AS log_date, level, count(*) AS n, count(DISTINCT source_file) AS n_files,
       max(length(payload)) AS max_len
FROM {sql.hits(source=sql.DISTINCT_LINES)}
WHERE log_date IS NOT NULL
GROUP BY ALL
"""


def compact_daily_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact lines into time-ordered daily archives and return each line's position."""
    archive = DailyArchive(spark, create_scratch_folder(spark, "archive"))
    return archive.load(read_table(spark, data_dir, "log_lines"))


COMPACT_DAILY_ARCHIVE_SQL = f"""
SELECT log_date, row_number() OVER (PARTITION BY log_date ORDER BY sort_us, source_file, line_no) AS position,
       sort_us, source_file, line_no
FROM (SELECT source_file, line_no, {sql.LOG_DATE} AS log_date,
             coalesce(last_value(time_us IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY line_no), 0) AS sort_us
      FROM {sql.parsed_lines(sql.DISTINCT_LINES)})
WHERE log_date IS NOT NULL
"""


def apply_log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ``log_records``, roll up expired non-error records into daily counts, and return the table."""
    log = RetainedLog(spark, create_scratch_folder(spark, "retained-log"))
    log.load(read_table(spark, data_dir, "log_records"))
    log.expire(RETENTION_CUTOFF)
    return log.table.read().select(
        "record_id", "log_date", "host", "level", "message", "n"
    )


APPLY_LOG_RETENTION_SQL = f"""
SELECT if(expires, NULL, record_id) AS record_id, log_date, host, level, if(expires, NULL, message) AS message,
       count(*) AS n
FROM (SELECT *, CAST(ts AS DATE) AS log_date,
             log_date < DATE '{RETENTION_CUTOFF}' AND level IS DISTINCT FROM 'ERROR' AS expires
      FROM {sql.DISTINCT_RECORDS})
GROUP BY ALL
"""
