"""Queries on the saved reports in ``report_runs`` and ``report_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import saved_reports
from loglens.operators.arrivals import split_by_time
from loglens.plans.saved_reports import LatestReports, rank_saved_reports
from loglens.sources.scratch import create_scratch_folder
from loglens.sources.tables import read_table

_LATEST_RUNS = """(
    SELECT * FROM report_runs WHERE finished
    QUALIFY row_number() OVER (PARTITION BY kind, host, log_date ORDER BY saved_at DESC, report_id DESC) = 1)"""

_FIGURES = """(
    SELECT report_id, split_part(line, ',', 1) AS report_key,
           arg_min(CAST(split_part(line, ',', 2) AS BIGINT), line_no) AS n
    FROM report_lines WHERE regexp_matches(line, '^[^,]+,[0-9]{1,12}(,|$)')
    GROUP BY report_id, report_key)"""


def _read_runs_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "report_runs"), read_table(
        spark, data_dir, "report_lines"
    )


def load_saved_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines of all finished reports into typed rows, flagging malformed lines."""
    return saved_reports.parse_saved_reports(
        *_read_runs_and_lines(spark, data_dir)
    ).drop("line")


LOAD_SAVED_REPORTS_SQL = """
WITH checked AS (
    SELECT *, string_split(line, ',') AS cells,
           CASE WHEN kind IN ('level_counts', 'max_lengths')
                THEN regexp_full_match(line, '(DEBUG|INFO|WARN|ERROR),[0-9]{1,12}')
                WHEN kind = 'interval_errors' THEN regexp_matches(line, '^[^,]+,[0-9]{1,12},')
                WHEN kind = 'ranked_errors' THEN regexp_matches(line, '^[0-9]{1,12},[^,]+,')
                WHEN kind = 'interval_levels' THEN regexp_matches(line, '^[^,]+ - (DEBUG|INFO|WARN|ERROR),[0-9]{1,12},')
                ELSE false END AS is_valid
    FROM (SELECT DISTINCT * FROM report_lines) JOIN report_runs USING (report_id) WHERE finished)
SELECT report_id, line_no, kind, is_valid,
       CASE WHEN NOT is_valid THEN NULL WHEN kind = 'interval_errors' THEN cells[1]
            WHEN kind = 'ranked_errors' THEN cells[2]
            WHEN kind = 'interval_levels' THEN regexp_replace(cells[1], ' - [A-Z]+$', '') END AS interval_label,
       CASE WHEN is_valid AND kind NOT LIKE '%errors' THEN regexp_extract(cells[1], '[A-Z]+$') END AS level,
       CASE WHEN is_valid THEN CAST(cells[if(kind = 'ranked_errors', 1, 2)] AS BIGINT) END AS n,
       CASE WHEN is_valid AND len(cells) > 2 THEN array_to_string(cells[3:], ',') END AS payload_tail
FROM checked
"""


def rank_saved_error_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the intervals in each saved error report by error count."""
    return rank_saved_reports(
        *_read_runs_and_lines(spark, data_dir),
        f"{create_scratch_folder(spark, 'rankings')}/ranked",
    )


RANK_SAVED_ERROR_REPORTS_SQL = f"""
SELECT report_id, row_number() OVER (PARTITION BY report_id ORDER BY n DESC, interval_label, line_no) AS position,
       n, interval_label, payload_tail
FROM ({LOAD_SAVED_REPORTS_SQL}) WHERE kind = 'interval_errors' AND is_valid
"""


def upsert_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert report runs in two batches ordered by ``saved_at`` and return the latest reports."""
    runs, lines = _read_runs_and_lines(spark, data_dir)
    latest_reports = LatestReports(
        spark, create_scratch_folder(spark, "latest-reports")
    )
    for batch in split_by_time(runs, F.col("saved_at"), parts=2):
        latest_reports.load(batch, lines)
    return latest_reports.read()


UPSERT_LATEST_REPORTS_SQL = f"""
SELECT DISTINCT kind, host, log_date, report_id, line_no, line FROM {_LATEST_RUNS} JOIN report_lines USING (report_id)
"""


def merge_saved_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet-wide metrics from the latest report for each kind, host and day."""
    return saved_reports.merge_reports(*_read_runs_and_lines(spark, data_dir))


MERGE_SAVED_REPORTS_SQL = f"""
SELECT kind, report_key, CAST(if(kind = 'max_lengths', max(n), sum(n)) AS BIGINT) AS value, count(*) AS n_reports
FROM {_LATEST_RUNS} JOIN {_FIGURES} USING (report_id)
WHERE kind IN ('level_counts', 'max_lengths', 'interval_levels', 'interval_errors')
GROUP BY kind, report_key
"""


def compare_report_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics added, removed or changed by each report rerun."""
    return saved_reports.compare_reruns(*_read_runs_and_lines(spark, data_dir))


COMPARE_REPORT_RERUNS_SQL = f"""
WITH pairs AS (
    SELECT report_id,
           lag(report_id) OVER (PARTITION BY kind, host, log_date ORDER BY saved_at, report_id) AS previous_id
    FROM report_runs WHERE finished AND kind <> 'ranked_errors'
    QUALIFY previous_id IS NOT NULL),
earlier AS (SELECT pairs.*, report_key, n AS old_n FROM pairs JOIN {_FIGURES} f ON f.report_id = previous_id),
later AS (SELECT pairs.*, report_key, n AS new_n FROM pairs JOIN {_FIGURES} f ON f.report_id = pairs.report_id)
SELECT report_id, previous_id, report_key, old_n, new_n,
       CASE WHEN old_n IS NULL THEN 'added' WHEN new_n IS NULL THEN 'removed' ELSE 'changed' END AS difference
FROM earlier FULL JOIN later USING (report_id, previous_id, report_key)
WHERE old_n IS DISTINCT FROM new_n
"""
