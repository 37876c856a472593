"""End-to-end tests that verify the output files of the report jobs."""

import csv
import gzip
import json
from dataclasses import replace
from itertools import count
from unittest import mock

import pytest
from pyspark.errors import SparkRuntimeException

from loglens.plans import reports as jobs
from loglens.plans.stages import REQUEST_METADATA_FILE
from loglens.settings import ReportSettings
from loglens.sources.files import FileSystemClient
from loglens.sources.reports import read_report, write_report
from tests.helpers import (
    list_data_files,
    create_df,
    report_lines,
    stopping_at,
    collect_tuples,
    write_shard,
)
from tests.sample_logs import INTERVALS, LINES, PATTERN_LINES

PLAIN_SETTINGS = ReportSettings(dialect="plain")


@pytest.fixture
def logs(tmp_path):
    write_shard(tmp_path / "logs/a.0.log", LINES[:4])
    write_shard(tmp_path / "logs/host/a.1.log", LINES[4:])
    write_shard(tmp_path / "logs/_done", ["10:00:00.500 [t] INFO  app - marker"])
    return str(tmp_path / "logs")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_interval_levels_writes_single_sorted_csv(spark, logs, output):
    jobs.run_interval_levels(spark, logs, output, INTERVALS)
    rows = list(csv.reader(report_lines(output)))
    assert len(rows) == 7
    assert rows == sorted(rows)
    assert rows[1][:3] == ["10:00:01 - 10:00:03", "ERROR", "1"]
    assert json.loads(rows[1][3]) == ['a,"b"']


def test_plain_dialect_joins_fields_and_payloads_with_separator(spark, logs, output):
    report_df = jobs.run_interval_levels(
        spark, logs, output, INTERVALS, ReportSettings(dialect="plain", separator="|")
    )
    assert report_lines(output)[0] == "10:00 - 10:00:00.999 - INFO|1|inside"
    assert report_lines(output)[5] == "10:00:02 - 10:00:04 - INFO|2|padded|xERRORx"
    assert collect_tuples(report_df)[5] == (
        "10:00:02 - 10:00:04",
        "INFO",
        2,
        "padded|xERRORx",
    )


@pytest.mark.parametrize("dialect", ["csv", "plain"])
def test_payload_lists_can_be_omitted(spark, logs, output, dialect):
    report_df = jobs.run_interval_levels(
        spark, logs, output, INTERVALS, ReportSettings(dialect=dialect, lists=False)
    )
    assert "inside" not in report_lines(output)[0]
    assert collect_tuples(report_df)[0][:3] == ("10:00 - 10:00:00.999", "INFO", 1)


def test_level_reports(spark, logs, tmp_path):
    jobs.run_level_counts(spark, logs, str(tmp_path / "counts"))
    jobs.run_max_lengths(spark, logs, str(tmp_path / "lengths"))
    assert report_lines(tmp_path / "counts") == [
        "DEBUG,1",
        "ERROR,4",
        "INFO,4",
        "WARN,2",
    ]
    assert report_lines(tmp_path / "lengths") == [
        "DEBUG,9",
        "ERROR,7",
        "INFO,8",
        "WARN,9",
    ]


def test_level_pattern_delimiter_and_separator_are_configurable(
    spark, tmp_path, output
):
    write_shard(tmp_path / "a.log", ["1|FATAL|no room left||", "2|note|x", "3|INFO|y"])
    settings = ReportSettings(
        level_pattern="FATAL|(?i:NOTE)", delimiter=r"\|", separator="\t"
    )
    jobs.run_max_lengths(spark, str(tmp_path / "*.log"), output, settings)
    assert report_lines(output) == ["FATAL\t12", "note\t1"]


def test_reads_gzip_shards_with_crlf_and_invalid_utf8(spark, tmp_path, output):
    # The invalid UTF-8 is synthetic test data.
    (tmp_path / "a.log.gz").write_bytes(
        gzip.compress(b"10:00:01 INFO a\r\n10:00:02 ERROR \xffb\r\n10:00:03 WARN c")
    )
    report_df = jobs.run_interval_levels(
        spark, (tmp_path / "a.log.gz").as_uri(), output, [("10:00", "11:00")]
    )
    assert collect_tuples(report_df, "level", "payloads") == [
        ("ERROR", ["\ufffdb"]),
        ("INFO", ["a"]),
        ("WARN", ["c"]),
    ]


def test_pattern_reports(spark, tmp_path):
    write_shard(tmp_path / "a.log", PATTERN_LINES)
    input_path = str(tmp_path / "a.log")
    settings = ReportSettings(pattern="(B7k){5,}", dialect="plain")
    jobs.run_pattern_levels(
        spark, input_path, str(tmp_path / "levels"), INTERVALS, settings
    )
    jobs.run_pattern_error_ranking(
        spark, input_path, str(tmp_path / "ranking"), INTERVALS, settings
    )
    jobs.run_longest_matches(spark, input_path, str(tmp_path / "longest"), settings)
    assert (
        report_lines(tmp_path / "levels")[0]
        == "10:00 - 10:00:00.999 - INFO,1," + "B7k" * 6
    )
    assert report_lines(tmp_path / "ranking") == ["1,10:00:01 - 10:00:03," + "B7k" * 5]
    assert report_lines(tmp_path / "longest") == ["ERROR,15,31", "INFO,18,18"]


def test_existing_output_raises_and_is_not_overwritten(spark, logs, tmp_path):
    write_shard(tmp_path / "out/keep.txt", ["precious"])
    with pytest.raises(FileExistsError):
        jobs.run_level_counts(spark, logs, str(tmp_path / "out"))
    assert report_lines(tmp_path / "out") == ["precious"]


def test_failed_job_leaves_no_output(spark, logs, tmp_path):
    with pytest.raises(SparkRuntimeException):
        jobs.run_interval_levels(
            spark, logs, str(tmp_path / "out"), INTERVALS, ReportSettings(strict=True)
        )
    assert not (tmp_path / "out").exists()


def test_ranking_resumes_from_intermediate_report_when_request_matches(
    spark, logs, tmp_path, output
):
    counts_path = str(tmp_path / "counts")
    with stopping_at(jobs, "read_report"):
        jobs.run_error_ranking(
            spark, logs, counts_path, output, INTERVALS, PLAIN_SETTINGS
        )
    with pytest.raises(FileExistsError, match="other input or settings"):
        jobs.run_error_ranking(
            spark, logs, counts_path, output, INTERVALS[1:], PLAIN_SETTINGS
        )
    with mock.patch.object(
        jobs, "read_logs", side_effect=AssertionError("the logs were scanned again")
    ):
        jobs.run_error_ranking(
            spark, logs, counts_path, output, INTERVALS, PLAIN_SETTINGS
        )
    assert report_lines(output) == [
        "2,10:00:02 - 10:00:04,WARNERROR,xERRORx",
        '1,10:00:01 - 10:00:03,a,"b"',
    ]


def test_saved_plain_report_is_ranked_numerically_without_data_loss(
    spark, tmp_path, output
):
    write_shard(
        tmp_path / "saved",
        ["10:02 - 10:03,2,x,y,z,", "10:00 - 10:01,2,a,2", "10:01 - 10:02,10,b"],
    )
    jobs.run_saved_ranking(spark, str(tmp_path / "saved"), output, PLAIN_SETTINGS)
    assert report_lines(output) == [
        "10,10:01 - 10:02,b",
        "2,10:00 - 10:01,a,2",
        "2,10:02 - 10:03,x,y,z,",
    ]


def test_malformed_plain_report_line_raises(spark, tmp_path):
    write_shard(tmp_path / "saved", ["INFO,many"])
    with pytest.raises(SparkRuntimeException, match="INFO,many"):
        read_report(
            spark, str(tmp_path / "saved"), "level_counts", PLAIN_SETTINGS
        ).collect()


@pytest.mark.parametrize("separator", [",", ";", "\t", " ", ":", "||", "\\"])
def test_csv_round_trip_is_lossless(spark, output, separator):
    payloads = [
        " ",
        '"',
        '""',
        "\\",
        '\\"',
        ",;\t||",
        "null",
        "",
        "#",
        "\x00",
        "🚀\u2028",
        "x" * 100_000,
    ]
    rows = [(7, "10:00 - 10:01", len(payloads), payloads)]
    settings = ReportSettings(separator=separator)
    schema = "interval_id long, interval_label string, n long, payloads array<string>"
    write_report(create_df(spark, rows, schema), output, "interval_errors", settings)
    assert (
        collect_tuples(read_report(spark, output, "interval_errors", settings)) == rows
    )


def test_combined_run_skips_completed_reports_on_retry(
    spark, logs, tmp_path, output, monkeypatch
):
    def fail_on_level_counts(report, path, kind, settings):
        if kind == "level_counts":
            write_shard(tmp_path / "out/level_counts/part-0", ["half a report"])
            raise OSError("disk full")
        write_report(report, path, kind, settings)

    with monkeypatch.context() as patcher, pytest.raises(
        jobs.ReportWriteError, match="level_counts"
    ):
        patcher.setattr(jobs, "write_report", fail_on_level_counts)
        jobs.run_all_reports(spark, logs, output, INTERVALS)
    completed_files = list_data_files(f"{output}/max_lengths")

    jobs.run_all_reports(spark, logs, output, INTERVALS)
    assert list_data_files(f"{output}/max_lengths") == completed_files != []
    assert report_lines(f"{output}/level_counts") == [
        "DEBUG,1",
        "ERROR,4",
        "INFO,4",
        "WARN,2",
    ]
    assert report_lines(f"{output}/interval_errors") == [
        "2,10:00:02 - 10:00:04",
        "1,10:00:01 - 10:00:03",
    ]
    assert report_lines(f"{output}/interval_levels")[0] == "10:00 - 10:00:00.999,INFO,1"


def test_combined_run_writes_selected_reports_with_per_report_default_intervals(
    spark, tmp_path, output
):
    write_shard(tmp_path / "a.log", ["11:44:27.5 ERROR a", "11:44:40 ERROR b"])
    jobs.run_all_reports(
        spark,
        str(tmp_path / "a.log"),
        output,
        wanted=["interval_levels", "interval_errors"],
    )
    assert report_lines(f"{output}/interval_levels") == [
        "11:44:27 - 11:44:27.999,ERROR,1"
    ]
    assert report_lines(f"{output}/interval_errors") == ["2,11:44:25 - 11:44:45.999"]
    assert not (tmp_path / "out/level_counts").exists()


def test_combined_run_accepts_per_report_intervals(spark, tmp_path, output):
    write_shard(tmp_path / "a.log", ["10:30 ERROR a", "11:30 ERROR b"])
    jobs.run_all_reports(
        spark,
        str(tmp_path / "a.log"),
        output,
        [("10:00", "11:00")],
        error_intervals=[("09:00", "12:00")],
    )
    assert report_lines(f"{output}/interval_levels") == ["10:00 - 11:00,ERROR,1"]
    assert report_lines(f"{output}/interval_errors") == ["2,09:00 - 12:00"]


def test_configured_reports_use_per_report_settings(spark, tmp_path, output):
    write_shard(
        tmp_path / "a.log",
        [
            "10:30 INFO b",
            "10:31 INFO a,z",
            "10:30|FATAL|x y",
            "11:30|FATAL|q",
            "11:31|FATAL|p",
        ],
    )
    hourly_intervals_df = create_df(
        spark,
        [(1, "hours", "10:00", "11:00"), (2, "hours", "11:00", "12:00")],
        "time_intervals",
    )
    requests = {
        "interval_levels": jobs.ReportRequest(intervals=[("10:00", "12:00")]),
        "interval_errors": jobs.ReportRequest(
            replace(
                PLAIN_SETTINGS, error_pattern="FATAL", delimiter=r"\|", separator=";"
            ),
            hourly_intervals_df,
        ),
        "level_counts": jobs.ReportRequest(
            ReportSettings(level_pattern="FATAL", separator="\t")
        ),
    }
    jobs.run_configured_reports(spark, str(tmp_path / "a.log"), output, requests)
    assert {
        name: report_lines(f"{output}/{name}") for name in jobs.COMBINED_REPORTS
    } == {
        "interval_levels": ['10:00 - 12:00,INFO,2,"[""a,z"",""b""]"'],
        "interval_errors": ["2;11:00 - 12:00;p;q", "1;10:00 - 11:00;x y"],
        "level_counts": ["FATAL\t3"],
        "max_lengths": ["INFO,3"],
    }
    with pytest.raises(FileExistsError, match="other input or settings"):
        jobs.run_configured_reports(spark, str(tmp_path / "a.log"), output)


@pytest.mark.parametrize("job", ["ranking", "combined"])
def test_resume_requires_matching_request_metadata(spark, logs, tmp_path, output, job):
    interval_rows = [(1, "hours", "10:00", "11:00"), (2, "minutes", "10:00", "10:01")]
    create_df(spark, interval_rows, "time_intervals").write.parquet(
        str(tmp_path / "lists")
    )
    first_stage_dir = tmp_path / "out/summary"
    attempt_counter = count()

    def run_job(list_name):
        intervals_df = spark.read.parquet(str(tmp_path / "lists")).filter(
            f"list_name = '{list_name}'"
        )
        if job == "ranking":
            return jobs.run_error_ranking(
                spark,
                logs,
                str(first_stage_dir),
                f"{output}/{next(attempt_counter)}",
                intervals_df,
            )
        return jobs.run_all_reports(
            spark, logs, output, intervals_df, wanted=["interval_errors"]
        )

    def assert_resume_rejected(list_name):
        with pytest.raises(FileExistsError, match="other input or settings"):
            run_job(list_name)

    with stopping_at(FileSystemClient, "write_text"):
        run_job("minutes")
    assert not first_stage_dir.exists()
    run_job("hours")
    assert_resume_rejected("minutes")

    metadata_backup = (first_stage_dir / REQUEST_METADATA_FILE).rename(
        tmp_path / "note"
    )
    assert_resume_rejected("hours")
    metadata_backup.rename(first_stage_dir / REQUEST_METADATA_FILE)
    with mock.patch.object(
        jobs, "read_logs", side_effect=AssertionError("the logs were scanned again")
    ):
        run_job("hours")
    write_shard(tmp_path / "logs/late.log", ["10:00:30 ERROR late"])
    assert_resume_rejected("hours")
