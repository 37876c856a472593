"""Queries that audit log delivery and data quality."""

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import audits
from loglens.queries import sql_parts as sql
from loglens.sources.tables import read_table


def shard_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's delivered lines and bytes against the directory listing."""
    return audits.audit_delivery(
        read_table(spark, data_dir, "log_lines"),
        read_table(spark, data_dir, "shard_files"),
    )


SHARD_DELIVERY_AUDIT_SQL = """
WITH copies AS (SELECT source_file, line_no, strlen(line) + 1 AS n_bytes, count(*) AS n FROM log_lines GROUP BY ALL),
files AS (
    SELECT source_file, count(line_no) AS n_lines, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS n_repeats,
           CAST(coalesce(sum(n_bytes), 0) AS BIGINT) AS delivered_bytes, size_bytes
    FROM copies FULL JOIN shard_files USING (source_file)
    GROUP BY source_file, size_bytes)
SELECT *, CASE WHEN size_bytes IS NULL THEN 'unlisted' WHEN delivered_bytes = size_bytes THEN 'complete'
               WHEN n_lines = 0 THEN 'missing' WHEN delivered_bytes < size_bytes THEN 'short' ELSE 'grown' END AS status
FROM files WHERE NOT regexp_matches(source_file, '(^|/)[._][^/]*$')
"""


def missing_shard_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each day's shard numbers."""
    return audits.missing_shard_ranges(read_table(spark, data_dir, "log_lines"))


MISSING_SHARD_RANGES_SQL = f"""
SELECT series, log_date, lag(shard, 1, -1) OVER (PARTITION BY series, log_date ORDER BY shard) + 1 AS first_missing,
       shard - 1 AS last_missing
FROM (SELECT DISTINCT regexp_extract(source_file, {sql.DATED_FILENAME_PATTERN}, 1) AS series, {sql.LOG_DATE} AS log_date,
             try_cast(regexp_extract(source_file, {sql.DATED_FILENAME_PATTERN}, 3) AS BIGINT) AS shard
      FROM log_lines)
WHERE log_date IS NOT NULL
QUALIFY first_missing <= last_missing
"""


def copied_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with identical content but different names."""
    return audits.copied_shards(read_table(spark, data_dir, "log_lines"))


COPIED_SHARDS_SQL = f"""
SELECT source_file, min(source_file) OVER same AS kept_file, count(*) OVER same AS n_copies, len(content) AS n_lines
FROM (SELECT source_file, list(line ORDER BY line_no) AS content FROM {sql.DISTINCT_LINES} GROUP BY source_file)
WINDOW same AS (PARTITION BY content)
QUALIFY n_copies > 1
"""


def line_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by layout, including lines without a timestamp."""
    return audits.line_quality_profile(read_table(spark, data_dir, "log_lines"))


LINE_QUALITY_PROFILE_SQL = rf"""
SELECT source_file, count(*) FILTER (kind = 'long') AS n_long, count(*) FILTER (kind = 'short') AS n_short,
       count(*) FILTER (kind = 'timed') AS n_other_timed, count(*) FILTER (kind = 'blank') AS n_blank,
       count(*) FILTER (kind = 'untimed') AS n_untimed
FROM (SELECT source_file,
             CASE WHEN regexp_extract(line, {sql.LINE_PATTERN}, 4) <> '' THEN 'long'
                  WHEN regexp_matches(line, {sql.LINE_PATTERN}) THEN 'short' WHEN time_us IS NOT NULL THEN 'timed'
                  WHEN regexp_full_match(line, '[ \t]*') THEN 'blank' ELSE 'untimed' END AS kind
      FROM {sql.parsed_lines()})
GROUP BY source_file
"""


def level_hit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hits with each line's declared level to show how much level keywords in messages inflate reports."""
    return audits.level_hit_audit(read_table(spark, data_dir, "log_lines"))


LEVEL_HIT_AUDIT_SQL = f"""
SELECT coalesce(nullif(regexp_extract(line, {sql.LINE_PATTERN}, 3), ''), 'NONE') AS declared_level, level AS hit_level,
       count(*) AS n_hits, count(DISTINCT row_no) AS n_lines
FROM {sql.hits(source="(SELECT line, row_number() OVER () AS row_no FROM log_lines)")}
GROUP BY ALL
"""


def level_mix_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chi-square statistic of each host's level distribution against the default probabilities."""
    return audits.level_mix_check(read_table(spark, data_dir, "log_records"))


LEVEL_MIX_CHECK_SQL = f"""
SELECT host, n, errors / n AS error_share,
       (errors - n * 0.01) ** 2 / (n * 0.01) + (warnings - n * 0.19) ** 2 / (n * 0.19)
       + (debugs - n * 0.10) ** 2 / (n * 0.10) + (infos - n * 0.70) ** 2 / (n * 0.70) AS chi_square
FROM (SELECT host, count(*) AS n, count(*) FILTER (level = 'ERROR') AS errors,
             count(*) FILTER (level = 'WARN') AS warnings, count(*) FILTER (level = 'DEBUG') AS debugs,
             count(*) FILTER (level = 'INFO') AS infos
      FROM {sql.DISTINCT_RECORDS} WHERE host IS NOT NULL AND level IN ('DEBUG', 'INFO', 'WARN', 'ERROR')
      GROUP BY host)
"""
