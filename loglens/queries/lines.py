"""Queries on the text of ``log_lines``: parsing, searching, multi-line events and payload summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.tokens import extract_hit_levels
from loglens.operators import events, lines, payloads, reports, search
from loglens.plans.instances import ShardInstanceIndex, top_error_instances
from loglens.queries import sql_parts as sql
from loglens.sources.scratch import create_scratch_folder
from loglens.sources.tables import read_interval_list, read_table


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into its tokens, time, payload and level hits."""
    parsed = lines.parse_logs(read_table(spark, data_dir, "log_lines"))
    return parsed.select(
        *lines.LINE_KEY,
        "tokens",
        "time_us",
        "payload",
        extract_hit_levels(F.col("line")).alias("levels"),
    )


PARSE_LOG_LINES_SQL = f"""
SELECT source_file, line_no, CASE WHEN payload IS NULL THEN [] ELSE string_split(rtrim(line, ' '), ' ') END AS tokens,
       time_us, payload, {sql.levels()} AS levels
FROM {sql.parsed_lines()}
"""


def level_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits that the level reports count, each with its source location, time and payload."""
    hits = reports.extract_hits(read_table(spark, data_dir, "log_lines"))
    return hits.select(*lines.LINE_KEY, "time_us", "level", "payload")


LEVEL_HITS_SQL = (
    f"SELECT source_file, line_no, time_us, level, payload FROM {sql.hits()}"
)


def level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit count and maximum payload length per level in a single scan, without writing files."""
    return reports.level_summary(read_table(spark, data_dir, "log_lines"))


LEVEL_SUMMARY_SQL = f"SELECT level, count(*) AS n, max(length(payload)) AS max_len FROM {sql.hits()} GROUP BY level"


def match_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose payload contains the designated pattern, with the matched instances."""
    matching = lines.match_pattern(
        lines.parse_logs(read_table(spark, data_dir, "log_lines"))
    )
    return matching.select(*lines.LINE_KEY, "payload", "instances")


MATCH_PATTERN_SQL = f"""
SELECT source_file, line_no, payload, {sql.instances("payload")} AS instances
FROM {sql.parsed_lines()} WHERE len(instances) > 0
"""


def multi_pattern_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches, matching lines and matching files for each regex in ``search_patterns``."""
    patterns = read_table(spark, data_dir, "search_patterns")
    return search.scan_for_patterns(read_table(spark, data_dir, "log_lines"), patterns)


def shard_instance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a persisted index to find candidate shards for the 100 instances with the most error lines."""
    log_lines = read_table(spark, data_dir, "log_lines")
    index = ShardInstanceIndex(spark, f"{create_scratch_folder(spark, 'index')}/index")
    index.add(log_lines)
    return index.candidates(top_error_instances(log_lines))


def assemble_multiline_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each timestamped line and its continuation lines, such as a stack trace, into one event."""
    return events.multiline_events(read_table(spark, data_dir, "log_lines"))


_NUMBERED_EVENTS = f"""(
    SELECT *, count(time_us) OVER (PARTITION BY source_file ORDER BY line_no) AS event_no
    FROM {sql.parsed_lines(sql.DISTINCT_LINES)})"""

ASSEMBLE_MULTILINE_EVENTS_SQL = f"""
SELECT source_file, min(line_no) AS first_line_no, count(*) AS n_lines, max(time_us) AS time_us,
       string_agg(line, chr(10) ORDER BY line_no) AS event_text
FROM {_NUMBERED_EVENTS}
GROUP BY source_file, event_no
"""


def exception_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stack traces by thrown exception and root cause."""
    return events.exception_root_causes(read_table(spark, data_dir, "log_lines"))


EXCEPTION_ROOT_CAUSES_SQL = f"""
WITH classes AS (
    SELECT *, regexp_extract(line, '^(?:Caused by: )?([A-Za-z0-9_.$]+(?:Exception|Error))(?::|$)', 1) AS class
    FROM {_NUMBERED_EVENTS})
SELECT thrown, root_cause, count(*) AS n_events, count(DISTINCT source_file) AS n_files
FROM (SELECT source_file, arg_min(class, line_no) AS thrown, arg_max(class, line_no) AS root_cause
      FROM classes WHERE class <> '' GROUP BY source_file, event_no)
GROUP BY thrown, root_cause
"""


def error_context_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines containing ERROR with three lines of context on each side, grouped into contiguous blocks."""
    return events.extract_error_context(read_table(spark, data_dir, "log_lines"))


ERROR_CONTEXT_LINES_SQL = f"""
WITH context AS (
    SELECT source_file, line_no, line, contains(line, 'ERROR') AS is_error FROM {sql.DISTINCT_LINES}
    QUALIFY bool_or(is_error) OVER (
        PARTITION BY source_file ORDER BY line_no RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING))
SELECT source_file, line_no, line, is_error, min(line_no) OVER (PARTITION BY source_file, run) AS block_start
FROM (SELECT *, line_no - row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS run FROM context)
"""


def longest_payloads_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 longest payloads per level, with their source file and line number."""
    return payloads.find_longest_payloads(read_table(spark, data_dir, "log_lines"))


LONGEST_PAYLOADS_TOP_SQL = f"""
SELECT level, row_number() OVER (PARTITION BY level ORDER BY length(payload) DESC, source_file, line_no) AS position,
       source_file, line_no, length(payload) AS payload_len, payload
FROM (SELECT DISTINCT level, source_file, line_no, payload FROM {sql.hits()})
QUALIFY position <= 20
"""


def approx_distinct_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit count and approximate distinct payload count per hour of day and level."""
    hours = read_interval_list(spark, data_dir, "hours")
    return payloads.estimate_distinct_payloads(
        read_table(spark, data_dir, "log_lines"), hours
    )


def approx_payload_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p50, p90, p99 and maximum payload length per host and level."""
    return payloads.payload_length_quantiles(read_table(spark, data_dir, "log_lines"))


APPROX_PAYLOAD_LENGTH_QUANTILES_SQL = f"""
SELECT host, level, n, lengths[(n * 50 + 99) // 100] AS p50, lengths[(n * 90 + 99) // 100] AS p90,
       lengths[(n * 99 + 99) // 100] AS p99, lengths[n] AS max_len
FROM (SELECT host, level, count(*) AS n, list_sort(list(length(payload))) AS lengths
      FROM {sql.hits()} WHERE host IS NOT NULL GROUP BY host, level)
"""


def approx_frequent_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payloads that account for at least 0.5% of a level's hits."""
    return payloads.find_frequent_payloads(
        read_table(spark, data_dir, "log_lines")
    ).withColumnRenamed("n", "n_estimate")


APPROX_FREQUENT_PAYLOADS_SQL = f"""
SELECT level, payload, count(*) AS n_estimate, CAST(sum(count(*)) OVER (PARTITION BY level) AS BIGINT) AS level_hits
FROM {sql.hits()}
GROUP BY level, payload
QUALIFY n_estimate * 200 >= level_hits
"""
