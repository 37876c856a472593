"""Test the report operators on small, manually verifiable log samples."""

import pytest
from pyspark.errors import SparkRuntimeException

from loglens.operators import reports
from loglens.settings import ERROR_INTERVALS, LEVEL_INTERVALS, ReportSettings
from tests.helpers import create_lines_df, collect_tuples
from tests.sample_logs import INTERVALS, LINES, PATTERN_LINES


def test_single_line_with_default_intervals(spark):
    lines_df = create_lines_df(
        spark, ["11:44:27.040 [pool-1] ERROR  app.Gate$ - some!token"]
    )
    assert collect_tuples(
        reports.interval_level_distribution(lines_df, LEVEL_INTERVALS)
    ) == [(0, "11:44:27 - 11:44:27.999", "ERROR", 1, ["some!token"])]
    assert collect_tuples(reports.interval_error_counts(lines_df, ERROR_INTERVALS)) == [
        (0, "11:44:25 - 11:44:45.999", 1, ["some!token"])
    ]
    assert collect_tuples(reports.level_summary(lines_df)) == [("ERROR", 1, 10)]


def test_levels_per_interval(spark):
    report_df = reports.interval_level_distribution(
        create_lines_df(spark, LINES), INTERVALS
    )
    assert sorted(
        collect_tuples(report_df, "interval_id", "level", "n", "payloads")
    ) == [
        (0, "INFO", 1, ["inside"]),
        (1, "ERROR", 1, ['a,"b"']),
        (1, "WARN", 1, ["full"]),
        (2, "DEBUG", 1, ["WARNERROR"]),
        (2, "ERROR", 1, ["xERRORx"]),
        (2, "INFO", 2, ["padded", "xERRORx"]),
        (2, "WARN", 1, ["WARNERROR"]),
    ]


def test_ranks_intervals_by_error_pattern_matches(spark):
    ranking_df = reports.rank_error_intervals(
        reports.interval_error_counts(create_lines_df(spark, LINES), INTERVALS)
    )
    assert sorted(collect_tuples(ranking_df)) == [
        (1, 2, 2, "10:00:02 - 10:00:04", ["WARNERROR", "xERRORx"]),
        (2, 1, 1, "10:00:01 - 10:00:03", ['a,"b"']),
    ]


def test_ranking_breaks_ties_by_interval_list_order(spark):
    lines_df = create_lines_df(spark, ["09:30 ERROR a", "10:30 ERROR b"])
    counts_df = reports.interval_error_counts(
        lines_df, [("10:00", "11:00"), ("09:00", "10:00")]
    )
    assert sorted(
        collect_tuples(reports.rank_error_intervals(counts_df), "position", "payloads")
    ) == [(1, ["b"]), (2, ["a"])]


def test_includes_hits_in_first_and_last_minute_of_interval_list(spark):
    lines_df = create_lines_df(
        spark,
        [
            f"{time} INFO {time}"
            for time in ("09:58:59.9", "09:59", "10:01:00.000", "10:01:00.1")
        ],
    )
    hits_df = reports.extract_interval_hits(
        lines_df,
        [("10:00", "10:01"), ("09:59:00", "10:00")],
        ReportSettings(closed="both"),
    )
    assert collect_tuples(hits_df, "payload") == [("09:59",), ("10:01:00.000",)]


def test_counts_and_lengths_do_not_require_valid_time(spark):
    lines_df = create_lines_df(spark, LINES)
    strict_settings = ReportSettings(strict=True)
    assert dict(collect_tuples(reports.level_counts(lines_df, strict_settings))) == {
        "DEBUG": 1,
        "ERROR": 4,
        "INFO": 4,
        "WARN": 2,
    }
    assert dict(
        collect_tuples(reports.max_payload_length(lines_df, strict_settings))
    ) == {"DEBUG": 9, "ERROR": 7, "INFO": 8, "WARN": 9}


@pytest.mark.parametrize(
    "intervals", [INTERVALS, INTERVALS * 10], ids=["short list", "long list"]
)
def test_strict_mode_raises_only_for_hits_without_valid_time(spark, intervals):
    def count_hits(lines):
        return reports.extract_interval_hits(
            create_lines_df(spark, lines), intervals, ReportSettings(strict=True)
        ).count()

    with pytest.raises(SparkRuntimeException, match="without a valid time: oops"):
        count_hits(LINES)
    assert count_hits([line.replace("oops ERROR", "oops") for line in LINES]) == 8


def test_pattern_reports_count_messages_and_list_instances(spark):
    lines_df = create_lines_df(spark, PATTERN_LINES)
    assert sorted(
        collect_tuples(
            reports.pattern_distribution(lines_df, INTERVALS),
            "interval_id",
            "level",
            "n",
            "instances",
        )
    ) == [
        (0, "INFO", 2, ["B7k" * 6, "ae0" * 5]),
        (1, "ERROR", 1, ["B7k" * 5, "ae0" * 5]),
    ]
    assert collect_tuples(
        reports.pattern_error_ranking(lines_df, INTERVALS),
        "position",
        "n",
        "interval_id",
    ) == [(1, 1, 1)]


def test_longest_match_is_independent_of_longest_payload(spark):
    longest_df = reports.longest_pattern_match(create_lines_df(spark, PATTERN_LINES))
    assert sorted(collect_tuples(longest_df)) == [("ERROR", 15, 31), ("INFO", 18, 18)]


@pytest.mark.usefixtures("large_data_plans")
def test_pagination_splits_duplicate_payloads_across_pages(spark):
    lines_df = create_lines_df(
        spark, [f"10:00:00.5 INFO {payload}" for payload in "cbbbbbbad"]
    )
    pages_df = reports.interval_payload_pages(lines_df, INTERVALS, page_size=4)
    assert sorted(collect_tuples(pages_df, "page", "n", "payloads")) == [
        (0, 4, [*"abbb"]),
        (1, 4, [*"bbbc"]),
        (2, 1, ["d"]),
    ]


@pytest.mark.parametrize(
    "wrong",
    [{"closed": "open"}, {"dialect": "tsv"}, {"delimiter": ""}, {"separator": ""}],
)
def test_rejects_invalid_report_settings(wrong):
    with pytest.raises(ValueError):
        ReportSettings(**wrong)
