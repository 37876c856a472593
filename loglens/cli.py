"""Reports, generators, loaders and streams for text logs. Arguments can be kept in a file and given as @FILE."""

import argparse
import shlex
import sys
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from loglens import settings
from loglens.functions.regexes import THREAD_STACK_OPTION
from loglens.plans import reports, shards
from loglens.plans.ingest import DailyLevelReport, LogTable
from loglens.plans.retention import RETAINED_LEVELS, RetainedLog
from loglens.queries.catalog import QUERIES
from loglens.settings import GeneratorSettings, PatternTemplate, ReportSettings
from loglens.sources.scratch import materialize_scratch_table
from loglens.sources.shards import read_numbered_logs, stream_logs
from loglens.sources.tables import stream_table
from loglens.streaming.errors import ErrorBursts, WarningErrorPairs
from loglens.streaming.landing import PatternAlerts, RecordIngest
from loglens.streaming.reports import (
    ErrorIntervalRanking,
    IntervalLevelCounts,
    LevelReport,
)
from loglens.streaming.windows import ErrorRateAlerts, MinuteLevelWindows

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser

_PATH_ARG_HELP = {
    "source": "text to read: a file, a folder or a glob",
    "records": "Parquet table of log records",
    "data_dir": "folder of Parquet tables",
    "intermediate": "folder for the counts per interval",
    "output": "folder to write",
    "config": "TOML file with one table of settings and intervals per report",
    "table": "folder of a stored table of log records",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    builder = SparkSession.builder.appName("loglens").config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    )
    for role in ("driver", "executor"):
        builder = builder.config(
            f"spark.{role}.defaultJavaOptions", THREAD_STACK_OPTION
        )
    try:
        args.run(SparkSession.getActiveSession() or builder.getOrCreate(), args)
    except (ValueError, FileExistsError, reports.ReportWriteError) as error:
        print(f"loglens: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> Parser:
    """Build the argument parser for all commands. Omitted options use the defaults in ``loglens.settings``."""
    parser = Parser(prog="loglens", description=__doc__, fromfile_prefix_chars="@")
    parser.convert_arg_line_to_args = partial(shlex.split, comments=True)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        summary: str,
        handler: Callable,
        paths: str,
        *option_sets: Callable[[Parser], None],
    ) -> Parser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(run=handler)
        for path in paths.split():
            subparser.add_argument(path, help=_PATH_ARG_HELP[path])
        for add_options in option_sets:
            add_options(subparser)
        return subparser

    def add_report(
        name: str,
        summary: str,
        job: Callable,
        *option_sets: Callable,
        paths: str = "source output",
    ) -> None:
        add_command(
            name,
            summary,
            partial(_run_report, job),
            paths,
            _add_report_options,
            *option_sets,
        )

    def add_shard_watcher(
        name: str, summary: str, job: type, *option_sets: Callable
    ) -> None:
        handler = partial(_run_watch, job, None)
        add_command(
            name,
            summary,
            handler,
            "source output",
            _add_trigger_option,
            _add_report_options,
            *option_sets,
        )

    def add_table_watcher(
        name: str, summary: str, job: type, table: str = "log_records"
    ) -> None:
        add_command(
            name,
            summary,
            partial(_run_watch, job, table),
            "data_dir output",
            _add_trigger_option,
        )

    add_report(
        "interval-levels",
        "messages per interval and level",
        reports.run_interval_levels,
        _add_interval_options,
    )
    add_report(
        "error-ranking",
        "intervals ranked by their errors",
        reports.run_error_ranking,
        _add_interval_options,
        paths="source intermediate output",
    )
    add_report(
        "rank-saved", "the ranking of a saved error report", reports.run_saved_ranking
    )
    add_report("level-counts", "messages per level", reports.run_level_counts)
    add_report("max-lengths", "the longest payload per level", reports.run_max_lengths)
    add_report(
        "pattern-levels",
        "pattern matches per interval and level",
        reports.run_pattern_levels,
        _add_interval_options,
    )
    add_report(
        "pattern-error-ranking",
        "intervals ranked by their errors with the pattern",
        reports.run_pattern_error_ranking,
        _add_interval_options,
    )
    add_report(
        "longest-matches",
        "the longest pattern instance per level",
        reports.run_longest_matches,
    )
    add_report(
        "all-reports",
        "four reports from one scan",
        reports.run_all_reports,
        _add_interval_options,
        _add_combined_options,
    )
    add_command(
        "configured-reports",
        "four reports, each with its own settings",
        _run_configured_reports,
        "config source output",
    )

    add_command(
        "generate",
        "write synthetic log shards",
        _run_generate,
        "output",
        _add_generator_options,
        _add_shard_options,
    )
    add_command(
        "export",
        "write a table of records as shards",
        _run_export,
        "records output",
        _add_shard_options,
    )
    add_command(
        "import",
        "turn shards into input tables for the queries",
        _run_import,
        "source data_dir",
    )
    add_command(
        "ingest",
        "load shards into a typed table by day",
        partial(_run_load, LogTable),
        "source output",
    )
    add_command(
        "daily-report",
        "merge new shards into a daily report",
        partial(_run_load, DailyLevelReport),
        "source output",
    )
    add_command(
        "archive",
        "merge each day's shards in time order",
        _run_archive,
        "source output",
    )
    add_command("store", "add records to a stored table", _run_store, "records table")
    add_command(
        "expire",
        "fold a stored table's old records into counts",
        _run_expire,
        "table",
        _add_retention_options,
    )

    add_shard_watcher(
        "watch-levels", "keep level counts and lengths current", LevelReport
    )
    add_shard_watcher(
        "watch-intervals",
        "keep counts per interval current",
        IntervalLevelCounts,
        _add_interval_options,
    )
    add_shard_watcher(
        "watch-error-ranking",
        "keep the error ranking current",
        ErrorIntervalRanking,
        _add_interval_options,
    )
    add_table_watcher(
        "watch-pattern",
        "alert once per error line with the pattern",
        PatternAlerts,
        "log_lines",
    )
    add_table_watcher(
        "watch-records", "land each record once in a daily table", RecordIngest
    )
    add_table_watcher(
        "watch-minutes", "count records per minute and level", MinuteLevelWindows
    )
    add_table_watcher(
        "watch-error-rate", "track each host's share of errors", ErrorRateAlerts
    )
    add_table_watcher(
        "watch-bursts", "group each host's errors into bursts", ErrorBursts
    )
    add_table_watcher(
        "watch-warnings", "pair errors with the warnings before them", WarningErrorPairs
    )

    query_parser = add_command("query", "run a ready-made query", _run_query, "")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument("data_dir", help=_PATH_ARG_HELP["data_dir"])
    query_parser.add_argument(
        "output",
        nargs="?",
        default=None,
        help="new Parquet folder; without it, rows are shown",
    )
    return parser


def _add_report_options(parser: Parser) -> None:
    parser.add_argument("--level-pattern", help="regex that makes a token a hit")
    parser.add_argument("--error-pattern", help="regex that makes a token an error")
    parser.add_argument("--delimiter", help="regex between the tokens of a line")
    parser.add_argument("--pattern", help="regex that the pattern reports look for")
    parser.add_argument(
        "--closed",
        choices=settings.CLOSED_ENDS,
        help="which ends belong to an interval",
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on a hit without a valid time"
    )
    parser.add_argument(
        "--no-lists",
        dest="lists",
        action="store_false",
        help="write counts without payloads",
    )
    parser.add_argument("--separator", help="text between the fields of the report")
    parser.add_argument(
        "--dialect", choices=settings.DIALECTS, help="quoted or unquoted fields"
    )


def _add_interval_options(parser: Parser, prefix: str = "") -> None:
    group = parser.add_mutually_exclusive_group()
    option = f"--{prefix}interval"
    dest = f"{prefix}intervals".replace("-", "_")
    group.add_argument(
        option,
        dest=dest,
        action="append",
        nargs=2,
        metavar=("START", "END"),
        help="may be repeated",
    )
    group.add_argument(
        f"{option}-table",
        nargs=2,
        metavar=("PATH", "LIST"),
        help="a list in a time_intervals table",
    )


def _add_combined_options(parser: Parser) -> None:
    parser.add_argument(
        "--reports",
        dest="wanted",
        nargs="+",
        choices=reports.COMBINED_REPORTS,
        help="all by default",
    )
    _add_interval_options(parser, "error-")


def _add_retention_options(parser: Parser) -> None:
    parser.add_argument(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="first day that is kept whole",
    )
    parser.add_argument(
        "--keep",
        nargs="*",
        default=RETAINED_LEVELS,
        metavar="LEVEL",
        help="levels that never expire",
    )


def _add_trigger_option(parser: Parser) -> None:
    parser.add_argument(
        "--every",
        default=None,
        help="keep running and look for input this often, e.g. '1 minute'",
    )


def _add_generator_options(parser: Parser) -> None:
    size_group = parser.add_mutually_exclusive_group()
    size_group.add_argument(
        "--count", type=int, default=settings.RECORD_COUNT, help="number of lines"
    )
    size_group.add_argument("--minutes", type=int, help="event time to fill instead")
    parser.add_argument(
        "--start",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="time of the first line",
    )
    parser.add_argument("--seed", type=int, help="equal seeds give equal logs")
    parser.add_argument("--step-ms", type=int, help="event time between lines")
    parser.add_argument("--min-len", type=int, help="least base length of a message")
    parser.add_argument(
        "--len-span", type=int, help="number of base lengths from there up"
    )
    parser.add_argument(
        "--frequency", type=float, help="share of messages with a pattern instance"
    )
    parser.add_argument(
        "--pattern",
        dest="template",
        type=PatternTemplate.from_regex,
        help="regex to plant",
    )
    parser.add_argument(
        "--range",
        action="append",
        nargs=3,
        metavar=("LEVEL", "LOW", "HIGH"),
        help="once per level",
    )


def _add_shard_options(parser: Parser) -> None:
    parser.add_argument("--max-bytes", type=int, help="size at which a shard rolls")
    parser.add_argument(
        "--layout", choices=settings.LINE_LAYOUTS, help="with or without the logger"
    )


def _select_args(args: Arguments, *names: str) -> dict:
    return {name: value for name, value in vars(args).items() if name in names}


def _settings[T](kind: type[T], args: Arguments, **kwargs: object) -> T:
    return kind(**_select_args(args, *(field.name for field in fields(kind))), **kwargs)


def _build_job_options(spark: SparkSession, args: Arguments) -> dict:
    options = {
        "settings": _settings(ReportSettings, args),
        **_select_args(args, "intervals", "error_intervals", "wanted"),
    }
    for name, (path, list_name) in _select_args(
        args, "interval_table", "error_interval_table"
    ).items():
        options[name.replace("_table", "s")] = spark.read.parquet(path).filter(
            F.col("list_name") == list_name
        )
    return options


def _run_report(job: Callable, spark: SparkSession, args: Arguments) -> None:
    job(
        spark,
        **_select_args(args, "source", "intermediate", "output"),
        **_build_job_options(spark, args),
    )


def _run_configured_reports(spark: SparkSession, args: Arguments) -> None:
    requests = {}
    for name, report_config in tomllib.loads(Path(args.config).read_text()).items():
        intervals = report_config.pop("intervals", None)
        for setting in report_config:
            settings.require_one_of(
                "setting", setting, [field.name for field in fields(ReportSettings)]
            )
        requests[name] = reports.ReportRequest(
            ReportSettings(**report_config), intervals
        )
    reports.run_configured_reports(spark, args.source, args.output, requests)


def _run_generate(spark: SparkSession, args: Arguments) -> None:
    ranges = {
        level: (float(low), float(high))
        for level, low, high in getattr(args, "range", [])
    }
    config = _settings(GeneratorSettings, args, ranges=ranges or settings.LEVEL_RANGES)
    count = config.records_in(args.minutes) if "minutes" in args else args.count
    shards.generate_logs(
        spark,
        args.output,
        count,
        args.start,
        config,
        **_select_args(args, "max_bytes", "layout"),
    )


def _run_export(spark: SparkSession, args: Arguments) -> None:
    shards.export_records(
        spark.read.parquet(args.records),
        args.output,
        **_select_args(args, "max_bytes", "layout"),
    )


def _run_import(spark: SparkSession, args: Arguments) -> None:
    shards.import_logs(spark, args.source, args.data_dir)


def _run_load(target: type, spark: SparkSession, args: Arguments) -> None:
    target(spark, args.output).load_folder(args.source)


def _run_archive(spark: SparkSession, args: Arguments) -> None:
    lines = materialize_scratch_table(
        read_numbered_logs(spark, args.source), "numbered-lines"
    )
    shards.DailyArchive(spark, args.output).load(lines)


def _run_store(spark: SparkSession, args: Arguments) -> None:
    RetainedLog(spark, args.table).load(spark.read.parquet(args.records))


def _run_expire(spark: SparkSession, args: Arguments) -> None:
    RetainedLog(spark, args.table).expire(args.before, args.keep)


def _run_watch(
    job: type, table: str | None, spark: SparkSession, args: Arguments
) -> None:
    options = {} if table else _build_job_options(spark, args)
    stream = (
        stream_table(spark, args.data_dir, table)
        if table
        else stream_logs(spark, args.source)
    )
    streaming_job = job(spark, args.output, **options)
    streaming_job.start(stream, args.every).awaitTermination()
    streaming_job.result().show(truncate=60)


def _run_query(spark: SparkSession, args: Arguments) -> None:
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)
