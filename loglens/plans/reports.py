"""Report jobs that read text shards and write one file per report.

``source`` is a file, a folder or a glob of shards. ``output`` is a folder that must not exist yet.
Every job returns the rows of the report that it wrote.
"""

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import reports
from loglens.operators.intervals import Intervals
from loglens.plans.stages import Stages
from loglens.settings import DEFAULT_REPORT_SETTINGS as DEFAULTS
from loglens.settings import (
    ERROR_INTERVALS,
    LEVEL_INTERVALS,
    ReportSettings,
    require_one_of,
)
from loglens.sources.files import FileSystemClient
from loglens.sources.reports import read_report, write_report
from loglens.sources.scratch import checkpoint
from loglens.sources.shards import read_logs

logger = logging.getLogger(__name__)

# Maps the folder name of each report in a combined run to its output layout.
COMBINED_REPORTS = {
    "interval_levels": "interval_levels",
    "interval_errors": "ranked_errors",
    "level_counts": "level_counts",
    "max_lengths": "max_lengths",
}
_DEFAULT_INTERVALS = {
    "interval_levels": LEVEL_INTERVALS,
    "interval_errors": ERROR_INTERVALS,
}


@dataclass(frozen=True)
class ReportRequest:
    """Settings for one report in a configured run. Interval reports use their default intervals if none are given."""

    settings: ReportSettings = DEFAULTS
    intervals: Intervals | None = None


class ReportWriteError(RuntimeError):
    """Raised when some reports in a combined run could not be written. The remaining reports are complete."""


def run_interval_levels(
    spark: SparkSession,
    source: str,
    output: str,
    intervals: Intervals = LEVEL_INTERVALS,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Count and list the messages per interval and level."""
    FileSystemClient(spark).require_absent(output)
    report = reports.interval_level_distribution(
        read_logs(spark, source), intervals, settings
    )
    return _write_and_read_report(report, output, "interval_levels", settings)


def run_error_ranking(
    spark: SparkSession,
    source: str,
    intermediate: str,
    output: str,
    intervals: Intervals = ERROR_INTERVALS,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Write the errors per interval to ``intermediate``, then rank the intervals from that file.

    A completed intermediate report for the same shards, intervals and settings is reused, so a run interrupted
    between the two stages does not rescan the logs. Any other existing intermediate report is rejected. It is
    always written as quoted CSV so that no payload is lost or split.
    """
    fs = FileSystemClient(spark)
    fs.require_absent(output)
    csv_settings = replace(settings, dialect="csv")
    if not fs.is_finished(intermediate):
        fs.require_absent(intermediate)

    def write_error_counts(path: str) -> None:
        counts = reports.interval_error_counts(
            read_logs(spark, source), intervals, settings
        )
        write_report(counts, path, "interval_errors", csv_settings)

    Stages(spark, source, [intervals], [csv_settings]).ensure(
        intermediate, write_error_counts
    )
    saved_report = read_report(spark, intermediate, "interval_errors", csv_settings)
    write_report(saved_report, output, "ranked_errors", settings)
    return reports.rank_error_intervals(saved_report)


def run_saved_ranking(
    spark: SparkSession, source: str, output: str, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Rank the intervals of a saved error report, in either dialect, without reading the logs."""
    saved_report = read_report(spark, source, "interval_errors", settings)
    write_report(
        saved_report.withColumnRenamed("payload_tail", "payloads"),
        output,
        "ranked_errors",
        settings,
    )
    return reports.rank_error_intervals(saved_report)


def run_level_counts(
    spark: SparkSession, source: str, output: str, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Count the messages per level."""
    return _write_and_read_report(
        reports.level_counts(read_logs(spark, source), settings),
        output,
        "level_counts",
        settings,
    )


def run_max_lengths(
    spark: SparkSession, source: str, output: str, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Compute the maximum payload length per level."""
    return _write_and_read_report(
        reports.max_payload_length(read_logs(spark, source), settings),
        output,
        "max_lengths",
        settings,
    )


def run_pattern_levels(
    spark: SparkSession,
    source: str,
    output: str,
    intervals: Intervals = LEVEL_INTERVALS,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Count the messages containing the pattern per interval and level, and list their instances."""
    FileSystemClient(spark).require_absent(output)
    report = checkpoint(
        reports.pattern_distribution(read_logs(spark, source), intervals, settings)
    )
    write_report(report, output, "pattern_levels", settings)
    return report


def run_pattern_error_ranking(
    spark: SparkSession,
    source: str,
    output: str,
    intervals: Intervals = ERROR_INTERVALS,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Rank the intervals by the number of errors containing the pattern, and list the instances."""
    FileSystemClient(spark).require_absent(output)
    ranking = reports.pattern_error_ranking(
        read_logs(spark, source), intervals, settings
    )
    write_report(ranking, output, "ranked_pattern_errors", settings)
    return ranking


def run_longest_matches(
    spark: SparkSession, source: str, output: str, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Find each level's longest pattern instance and the length of the payload that contains it."""
    report = reports.longest_pattern_match(read_logs(spark, source), settings)
    return _write_and_read_report(report, output, "longest_matches", settings)


def run_all_reports(
    spark: SparkSession,
    source: str,
    output: str,
    intervals: Intervals | None = None,
    settings: ReportSettings = DEFAULTS,
    wanted: Sequence[str] = tuple(COMBINED_REPORTS),
    error_intervals: Intervals | None = None,
) -> dict[str, DataFrame]:
    """Write each report in ``wanted`` to its own folder, without payload lists, from a single scan of the logs.

    Unlike the single-report jobs, this one can resume in an existing ``output``: the scan summary and all
    completed reports are reused, and the rest is recomputed. If a report fails, the others are still
    written and ``ReportWriteError`` is raised at the end. The error ranking uses ``error_intervals``, falling back
    to ``intervals``; without either, each report uses its default intervals. Returns the rows of each requested report.
    """
    for name in wanted:
        require_one_of("report", name, COMBINED_REPORTS)
    interval_lists = _first_non_null_intervals(
        intervals, LEVEL_INTERVALS
    ), _first_non_null_intervals(error_intervals, intervals, ERROR_INTERVALS)

    def write_summary(path: str) -> None:
        reports.build_report_summary(
            read_logs(spark, source), *interval_lists, settings
        ).write.parquet(path)

    stages = Stages(spark, source, interval_lists, [settings])
    stages.ensure(f"{output}/summary", write_summary)
    report_dfs = _reports_from_summary(spark.read.parquet(f"{output}/summary"))
    return _write_reports_concurrently(
        stages, output, {name: (report_dfs[name], settings) for name in wanted}
    )


def run_configured_reports(
    spark: SparkSession,
    source: str,
    output: str,
    requests: Mapping[str, ReportRequest] | None = None,
) -> dict[str, DataFrame]:
    """Write all four reports from a single scan with per-report settings. Interval reports include payload lists.

    Reports missing from ``requests`` use the defaults. Resume and failure handling match ``run_all_reports``.
    """
    for name in requests or {}:
        require_one_of("report", name, COMBINED_REPORTS)
    requests = dict.fromkeys(COMBINED_REPORTS, ReportRequest()) | dict(requests or {})
    resolved_requests = [
        _resolve_request(name, request) for name, request in requests.items()
    ]

    def write_summary(path: str) -> None:
        reports.build_configured_summary(
            read_logs(spark, source), resolved_requests
        ).write.parquet(path)

    stages = Stages(spark, source, *zip(*resolved_requests, strict=True))
    stages.ensure(f"{output}/summary", write_summary)
    summary = spark.read.parquet(f"{output}/summary")
    reports_to_write = {}
    for index, (name, request) in enumerate(requests.items()):
        report_df = summary.filter(F.col("request") == index).drop("request")
        reports_to_write[name] = (
            report_df if request.settings.lists else report_df.drop("payloads")
        ), request.settings
    return _write_reports_concurrently(stages, output, reports_to_write)


def _resolve_request(
    name: str, request: ReportRequest
) -> tuple[Intervals | None, ReportSettings]:
    """Return the effective intervals, if any, and the settings used to find one report's hits."""
    settings = request.settings
    if name not in _DEFAULT_INTERVALS:
        return None, replace(settings, lists=False)
    pattern = (
        settings.error_pattern if name == "interval_errors" else settings.level_pattern
    )
    return _first_non_null_intervals(
        request.intervals, _DEFAULT_INTERVALS[name]
    ), replace(settings, level_pattern=pattern)


def _first_non_null_intervals(*lists: Intervals | None) -> Intervals:
    return next(intervals for intervals in lists if intervals is not None)


def _reports_from_summary(summary: DataFrame) -> dict[str, DataFrame]:
    level_summary = summary.filter("level IS NOT NULL")
    return {
        "interval_levels": level_summary.filter("interval_id IS NOT NULL").drop(
            "max_len"
        ),
        "interval_errors": summary.filter(
            "level IS NULL AND interval_id IS NOT NULL"
        ).drop("level", "max_len"),
        "level_counts": level_summary.groupBy("level").agg(F.sum("n").alias("n")),
        "max_lengths": level_summary.groupBy("level").agg(
            F.max("max_len").alias("max_len")
        ),
    }


def _write_reports_concurrently(
    stages: Stages,
    output: str,
    reports_to_write: Mapping[str, tuple[DataFrame, ReportSettings]],
) -> dict[str, DataFrame]:
    """Write the reports concurrently, since each write uses only one Spark task."""

    def try_write_report(name: str) -> bool:
        report_df, settings = reports_to_write[name]
        write = partial(
            write_report, report_df, kind=COMBINED_REPORTS[name], settings=settings
        )
        try:
            stages.ensure(f"{output}/{name}", write)
        except (OSError, PySparkException, Py4JJavaError):
            logger.exception("report %s failed", name)
            return False
        return True

    with ThreadPoolExecutor() as pool:
        results = dict(
            zip(
                reports_to_write,
                pool.map(try_write_report, reports_to_write),
                strict=True,
            )
        )
    if failed := [name for name, succeeded in results.items() if not succeeded]:
        raise ReportWriteError(f"failed reports: {', '.join(failed)}")
    return {name: report_df for name, (report_df, _) in reports_to_write.items()}


def _write_and_read_report(
    report: DataFrame, output: str, kind: str, settings: ReportSettings
) -> DataFrame:
    write_report(report, output, kind, settings)
    return read_report(report.sparkSession, output, kind, settings)
