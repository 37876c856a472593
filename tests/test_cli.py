"""End-to-end CLI tests, from log generation to reports."""

import pytest

from loglens.cli import main
from loglens.plans.retention import RetainedLog
from tests.helpers import list_data_files, read_file_lines, report_lines, collect_tuples


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory):
    log_dir = tmp_path_factory.mktemp("cli") / "logs"
    time_range_args = [
        "--start",
        "2025-03-03T11:44:00",
        "--minutes",
        1,
        "--step-ms",
        100,
    ]
    assert run("generate", log_dir, *time_range_args, "--max-bytes", 9000) == 0
    return log_dir


def run(*args):
    return main(list(map(str, args)))


def test_generate_covers_requested_duration(logs):
    assert len(list_data_files(logs)) > 1
    assert len(read_file_lines(*list_data_files(logs))) == 600


def test_reads_arguments_from_file(logs, tmp_path):
    (tmp_path / "args").write_text(
        "--interval 11:44 11:44:10  # one interval\n--closed both\n--level-pattern main\n"
    )
    assert (
        run(
            "interval-levels",
            logs,
            tmp_path / "out",
            f"@{tmp_path}/args",
            "--no-lists",
            "--separator",
            ";",
        )
        == 0
    )
    assert report_lines(tmp_path / "out") == ["11:44 - 11:44:10;main;101"]


def test_reads_intervals_from_table(logs, small_tables, tmp_path):
    table_args = [
        "--interval-table",
        f"{small_tables}/time_intervals.parquet",
        "minutes",
    ]
    options = ["--error-pattern", "main", "--no-lists"]
    assert (
        run(
            "error-ranking",
            logs,
            tmp_path / "counts",
            tmp_path / "out",
            *table_args,
            *options,
        )
        == 0
    )
    assert report_lines(tmp_path / "out") == ["599,11:44 - 11:45"]


def test_user_errors_print_message_and_return_nonzero_exit_code(logs, tmp_path, capsys):
    assert run("level-counts", logs, tmp_path) == 1
    assert run("generate", tmp_path / "out", "--range", "ERROR", 0, 1) == 1
    stderr = capsys.readouterr().err
    assert "already exists" in stderr and "level ranges are needed" in stderr


def test_imported_logs_can_be_queried(spark, logs, tmp_path):
    assert run("import", logs, tmp_path) == 0
    assert run("query", "shard_delivery_audit", tmp_path, tmp_path / "audit") == 0
    assert collect_tuples(spark.read.parquet(str(tmp_path / "audit")), "status") == [
        ("complete",)
    ] * len(list_data_files(logs))


@pytest.mark.parametrize(
    "command", ["all-reports", "ingest", "daily-report", "archive", "watch-levels"]
)
def test_resumable_commands_can_run_twice(logs, tmp_path, command):
    assert [run(command, logs, tmp_path / "out") for _ in range(2)] == [0, 0]
    assert list_data_files(tmp_path / "out")


@pytest.mark.parametrize(
    ("command", "first_line"),
    [
        (["level-counts"], "main,600"),
        (["longest-matches", "--pattern", "^.{3}"], "main,3,"),
        (
            ["pattern-levels", "--pattern", ".", "--no-lists"],
            "11:44:27 - 11:44:27.999,main,9",
        ),
        (
            ["pattern-error-ranking", "--pattern", ".", "--no-lists"],
            "209,11:44:25 - 11:44:45.999",
        ),
    ],
)
def test_report_commands_forward_options(logs, tmp_path, command, first_line):
    assert (
        run(
            *command,
            logs,
            tmp_path / "out",
            "--level-pattern",
            "main",
            "--error-pattern",
            "main",
        )
        == 0
    )
    assert report_lines(tmp_path / "out")[0].startswith(first_line)


def test_export_and_watch_error_rate_run_on_records_table(odd_tables, tmp_path):
    assert (
        run(
            "export",
            f"{odd_tables}/log_records.parquet",
            tmp_path / "logs",
            "--layout",
            "short",
        )
        == 0
    )
    assert (tmp_path / "logs/app.2025-03-09.0.log").is_file()
    assert run("watch-error-rate", odd_tables, tmp_path / "alerts") == 0
    assert list_data_files(tmp_path / "alerts/counts")


def test_reads_report_settings_from_config_file(logs, tmp_path):
    (tmp_path / "reports.toml").write_text(
        '[level_counts]\nlevel_pattern = "main"\nseparator = ";"\n'
    )
    assert (
        run("configured-reports", tmp_path / "reports.toml", logs, tmp_path / "out")
        == 0
    )
    assert [
        line.split(";")[0] for line in report_lines(tmp_path / "out/level_counts")
    ] == ["main"]


def test_records_can_be_stored_and_expired(spark, odd_tables, tmp_path):
    assert run("store", f"{odd_tables}/log_records.parquet", tmp_path / "log") == 0
    assert (
        run("expire", tmp_path / "log", "--before", "2030-01-01", "--keep", "WARN") == 0
    )
    retained_df = (
        RetainedLog(spark, str(tmp_path / "log")).records().filter("ts IS NOT NULL")
    )
    assert {row.level for row in retained_df.collect()} == {"WARN"}
