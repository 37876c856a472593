"""Queries that run the report jobs end to end on ``log_lines``.

The jobs read text, so the table is first exported as shards. Shards and reports are written to a
scratch folder; call the jobs in ``loglens.plans.reports`` directly to use custom paths.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import reports
from loglens.plans import reports as jobs
from loglens.queries import sql_parts as sql
from loglens.queries.text_input import text_shards
from loglens.settings import ERROR_INTERVALS, LEVEL_INTERVALS, ReportSettings
from loglens.sources.reports import read_report, write_report
from loglens.sources.scratch import create_scratch_folder
from loglens.sources.tables import read_interval_list, read_table


def interval_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and collect their payloads per level for the three default one-second intervals."""
    folder = create_scratch_folder(spark, "report")
    with text_shards(spark, data_dir) as logs_path:
        return jobs.run_interval_levels(spark, logs_path, f"{folder}/report")


INTERVAL_LEVEL_REPORT_SQL = f"""
SELECT interval_label, level, count(*) AS n, list_sort(list(payload)) AS payloads
FROM {sql.interval_hits(sql.literal_interval_list(LEVEL_INTERVALS))}
GROUP BY interval_label, level
"""


def error_interval_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three default error intervals by error count, using a saved intermediate report."""
    folder = create_scratch_folder(spark, "report")
    with text_shards(spark, data_dir) as logs_path:
        ranking = jobs.run_error_ranking(
            spark, logs_path, f"{folder}/counts", f"{folder}/report"
        )
    return ranking.drop("interval_id")


ERROR_INTERVAL_RANKING_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, interval_id) AS position, count(*) AS n, interval_label,
       list_sort(list(payload)) AS payloads
FROM {sql.interval_hits(sql.literal_interval_list(ERROR_INTERVALS), "ERROR")}
GROUP BY interval_id, interval_label
"""


def level_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per level across all lines."""
    folder = create_scratch_folder(spark, "report")
    with text_shards(spark, data_dir) as logs_path:
        return jobs.run_level_counts(spark, logs_path, f"{folder}/report")


LEVEL_COUNT_REPORT_SQL = f"SELECT level, count(*) AS n FROM {sql.hits()} GROUP BY level"


def longest_payload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum payload length per level."""
    folder = create_scratch_folder(spark, "report")
    with text_shards(spark, data_dir) as logs_path:
        return jobs.run_max_lengths(spark, logs_path, f"{folder}/report")


LONGEST_PAYLOAD_REPORT_SQL = (
    f"SELECT level, max(length(payload)) AS max_len FROM {sql.hits()} GROUP BY level"
)


def pattern_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits containing the designated pattern and collect the matches, per minute of day and level."""
    folder = create_scratch_folder(spark, "report")
    intervals = read_interval_list(spark, data_dir, "minutes")
    with text_shards(spark, data_dir) as logs_path:
        return jobs.run_pattern_levels(spark, logs_path, f"{folder}/report", intervals)


PATTERN_DISTRIBUTION_REPORT_SQL = f"""
SELECT interval_id, interval_label, level, count(*) AS n, list_sort(flatten(list(found))) AS instances
FROM (SELECT *, {sql.instances("payload")} AS found FROM {sql.interval_hits(sql.named_interval_list("minutes"))})
WHERE len(found) > 0
GROUP BY interval_id, interval_label, level
"""


def pattern_error_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ``watch`` intervals by the number of errors containing the designated pattern."""
    folder = create_scratch_folder(spark, "report")
    intervals = read_interval_list(spark, data_dir, "watch")
    with text_shards(spark, data_dir) as logs_path:
        return jobs.run_pattern_error_ranking(
            spark, logs_path, f"{folder}/report", intervals
        )


PATTERN_ERROR_RANKING_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, interval_id) AS position, count(*) AS n, interval_id,
       interval_label, list_sort(flatten(list(found))) AS instances
FROM (SELECT *, {sql.instances("payload")} AS found FROM {sql.interval_hits(sql.named_interval_list("watch"), "ERROR")})
WHERE len(found) > 0
GROUP BY interval_id, interval_label
"""


def longest_pattern_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match length and payload length for each level's longest match of the designated pattern."""
    folder = create_scratch_folder(spark, "report")
    with text_shards(spark, data_dir) as logs_path:
        return jobs.run_longest_matches(spark, logs_path, f"{folder}/report")


LONGEST_PATTERN_MATCH_REPORT_SQL = f"""
SELECT level, length(instance) AS match_len, length(payload) AS payload_len
FROM (SELECT level, payload, unnest({sql.instances("payload")}) AS instance FROM {sql.hits()})
QUALIFY row_number() OVER (PARTITION BY level ORDER BY match_len DESC, payload_len DESC) = 1
"""


def all_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all four reports' metrics over the ``shifts`` intervals in one run. Non-interval reports use ID -1."""
    folder = create_scratch_folder(spark, "report")
    intervals = read_interval_list(spark, data_dir, "shifts")
    with text_shards(spark, data_dir) as logs_path:
        report_dfs = jobs.run_all_reports(
            spark, logs_path, f"{folder}/reports", intervals
        )
    columns = {
        "interval_levels": ("interval_id", "level", "n"),
        "interval_errors": ("interval_id", F.lit("ERROR"), "n"),
        "level_counts": (F.lit(-1), "level", "n"),
        "max_lengths": (F.lit(-1), "level", "max_len"),
    }
    combined = reduce(
        DataFrame.union,
        (df.select(F.lit(name), *columns[name]) for name, df in report_dfs.items()),
    )
    return combined.toDF("report", "interval_id", "level", "value")


ALL_REPORTS_RUN_SQL = f"""
SELECT 'interval_levels' AS report, interval_id, level, count(*) AS value
FROM {sql.interval_hits(sql.named_interval_list("shifts"))} GROUP BY interval_id, level
UNION ALL
SELECT 'interval_errors', interval_id, level, count(*)
FROM {sql.interval_hits(sql.named_interval_list("shifts"), "ERROR")} GROUP BY interval_id, level
UNION ALL
SELECT 'level_counts', -1, level, n FROM ({LEVEL_COUNT_REPORT_SQL})
UNION ALL
SELECT 'max_lengths', -1, level, max_len FROM ({LONGEST_PAYLOAD_REPORT_SQL})
"""


def configured_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four reports in one run, each with its own default settings, including payload lists."""
    folder = create_scratch_folder(spark, "report")
    with text_shards(spark, data_dir) as logs_path:
        report_dfs = jobs.run_configured_reports(spark, logs_path, f"{folder}/reports")
    aligned_dfs = (
        df.select(
            F.lit(name),
            "interval_label",
            "level",
            "max_len" if name == "max_lengths" else "n",
            "payloads",
        )
        for name, df in report_dfs.items()
    )
    combined = reduce(DataFrame.union, aligned_dfs).toDF(
        "report", "interval_label", "level", "value", "payloads"
    )
    return combined.fillna({"interval_label": ""})


CONFIGURED_REPORTS_RUN_SQL = f"""
SELECT 'interval_levels' AS report, interval_label, level, n AS value, payloads FROM ({INTERVAL_LEVEL_REPORT_SQL})
UNION ALL SELECT 'interval_errors', interval_label, 'ERROR', n, payloads FROM ({ERROR_INTERVAL_RANKING_REPORT_SQL})
UNION ALL SELECT 'level_counts', '', level, n, [] FROM ({LEVEL_COUNT_REPORT_SQL})
UNION ALL SELECT 'max_lengths', '', level, max_len, [] FROM ({LONGEST_PAYLOAD_REPORT_SQL})
"""


def error_report_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write error counts and payloads per minute of day as semicolon-delimited CSV and read them back."""
    settings = ReportSettings(separator=";")
    lines = read_table(spark, data_dir, "log_lines")
    intervals = read_interval_list(spark, data_dir, "minutes")
    path = f"{create_scratch_folder(spark, 'report')}/report"
    write_report(
        reports.interval_error_counts(lines, intervals, settings),
        path,
        "interval_errors",
        settings,
    )
    return read_report(spark, path, "interval_errors", settings)


ERROR_REPORT_CSV_ROUND_TRIP_SQL = f"""
SELECT interval_id, interval_label, count(*) AS n, list_sort(list(payload)) AS payloads
FROM {sql.interval_hits(sql.named_interval_list("minutes"), "ERROR")}
GROUP BY interval_id, interval_label
"""


def rank_plain_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save error counts per minute of day without quoting, then rank them using only the saved report."""
    settings = ReportSettings(dialect="plain")
    lines = read_table(spark, data_dir, "log_lines")
    intervals = read_interval_list(spark, data_dir, "minutes")
    folder = create_scratch_folder(spark, "report")
    write_report(
        reports.interval_error_counts(lines, intervals),
        f"{folder}/counts",
        "interval_errors",
        settings,
    )
    return jobs.run_saved_ranking(
        spark, f"{folder}/counts", f"{folder}/report", settings
    )


RANK_PLAIN_ERROR_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, interval_label) AS position, n, interval_label,
       array_to_string(payloads, ',') AS payload_tail
FROM ({ERROR_REPORT_CSV_ROUND_TRIP_SQL})
"""
