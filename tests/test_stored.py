"""Stored tables stay consistent after repeated, late or partially failed loads."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from loglens.plans.ingest import DailyLevelReport, LogTable
from loglens.plans.retention import RetainedLog
from loglens.plans.saved_reports import LatestReports, rank_saved_reports
from loglens.plans.shards import DailyArchive
from loglens.queries import saved_reports, shards
from loglens.sources.files import FileSystemClient
from loglens.sources.scratch import (
    create_scratch_folder,
    scratch_folder,
    get_scratch_root,
)
from loglens.sources.stored import AppendOnlyTable, VersionedTable
from loglens.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    list_data_files,
    read_file_lines,
    create_df,
    stopping_at,
    collect_tuples,
    write_shard,
)

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
LINE_SCHEMA = "source_file string, line_no long, line string"


def test_scratch_folders_are_created_in_configured_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_context_removes_only_its_own_folder(spark):
    other_folder = Path(create_scratch_folder(spark, "test"))
    with scratch_folder(spark, "test") as folder:
        Path(folder, "file").touch()
    assert other_folder.exists() and not Path(folder).exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


def test_commit_overwrites_partitions_atomically(spark, tmp_path):
    schema = "log_date date, n long"
    table = VersionedTable(spark, str(tmp_path), schema, "log_date")
    assert table.read().isEmpty()
    table.commit(create_df(spark, [(MONDAY, 1), (TUESDAY, 2)], schema))
    with stopping_at(FileSystemClient, "rename"):
        table.commit(create_df(spark, [(MONDAY, 8), (TUESDAY, 9)], schema))
    assert sorted(collect_tuples(table.read())) == [(MONDAY, 1), (TUESDAY, 2)]

    table.commit(create_df(spark, [(TUESDAY, 3)], schema))
    assert sorted(collect_tuples(table.read())) == [(MONDAY, 1), (TUESDAY, 3)]
    assert collect_tuples(table.read([TUESDAY, date(2000, 1, 1)])) == [(TUESDAY, 3)]
    assert (table.version(), len(table.superseded_folders())) == (1, 1)


def test_each_line_is_ingested_or_quarantined_exactly_once(spark, odd_tables, tmp_path):
    lines_df = read_table(spark, odd_tables, "log_lines")
    log_table = LogTable(spark, str(tmp_path))
    for batch_df in (lines_df.filter("line_no < 40"), lines_df, lines_df):
        log_table.load(batch_df)
    assert_matches_sql(
        log_table.table.read().drop("log_date"), odd_tables, shards.INGEST_LOG_TABLE_SQL
    )
    keys = [
        collect_tuples(df, "source_file", "line_no")
        for df in (log_table.table.read(), log_table.quarantine.read(), lines_df)
    ]
    assert sorted(keys[0] + keys[1]) == sorted(set(keys[2]))
    assert set(collect_tuples(log_table.quarantine.read(), "reason")) == {
        ("undated file",),
        ("bad layout",),
    }
    assert {path.name for path in Path(log_table.table.path).iterdir()} == {
        "log_date=2025-03-09",
        "log_date=2025-03-10",
    }


def test_daily_report_counts_each_shard_once(spark, odd_tables, tmp_path):
    lines_df = read_table(spark, odd_tables, "log_lines")
    DailyLevelReport(spark, str(tmp_path)).load(
        lines_df.filter(F.col("source_file").endswith("0.log"))
    )
    with stopping_at(VersionedTable, "commit"):
        DailyLevelReport(spark, str(tmp_path)).load(
            lines_df.filter(F.col("source_file").startswith("h1"))
        )
    daily_report = DailyLevelReport(spark, str(tmp_path))
    daily_report.load(lines_df)
    daily_report.load(lines_df)
    assert_matches_sql(
        daily_report.report.read(), odd_tables, shards.INCREMENTAL_DAILY_REPORT_SQL
    )
    assert set(collect_tuples(daily_report.loaded_shards.read(), "source_file")) == set(
        collect_tuples(lines_df, "source_file")
    )


def test_append_only_table_deduplicates_and_prunes_date_partitions(spark, tmp_path):
    schema = "id long, log_date date"
    table = AppendOnlyTable(spark, str(tmp_path / "table"), schema, ["id"])
    table.append(create_df(spark, [(1, MONDAY), (2, TUESDAY)], schema))
    table.append(create_df(spark, [(2, TUESDAY), (3, TUESDAY)], schema))
    assert sorted(collect_tuples(table.read())) == [
        (1, MONDAY),
        (2, TUESDAY),
        (3, TUESDAY),
    ]
    assert [
        f"log_date={MONDAY}" in path
        for path in table.read([MONDAY, date(2000, 1, 1)]).inputFiles()
    ] == [True]


def test_incremental_folder_load_skips_already_loaded_shards(spark, tmp_path):
    old_shard = tmp_path / "logs/h 1/a.2025-03-03.0.log"
    write_shard(old_shard, ["10:00:00.000 [t] INFO  - aaaaaaaaaaaaaaaaaaaaaaaaaaaa"])
    daily_report = DailyLevelReport(spark, str(tmp_path / "daily"))
    log_table = LogTable(spark, str(tmp_path / "table"))
    for loader in (daily_report, log_table):
        loader.load_folder(str(tmp_path / "logs"))

    # Write a deliberately mismatched checksum file so that rereading the old shard would fail.
    old_shard.with_name(f".{old_shard.name}.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4) + bytes(4)
    )
    write_shard(
        tmp_path / "logs/h 1/a.2025-03-03.1.log", ["10:00:01.000 [t] INFO  - b"]
    )
    for loader in (daily_report, log_table) * 2:
        loader.load_folder(str(tmp_path / "logs"))
    assert collect_tuples(daily_report.report.read()) == [(MONDAY, "INFO", 2, 2, 28)]
    assert log_table.table.read().count() == 2
    with pytest.raises(Exception, match="FAILED_READ_FILE|Checksum"):
        spark.read.text(str(old_shard)).collect()


def test_retention_does_not_lose_or_double_count_records(spark, tmp_path):
    monday_ts = datetime(2025, 3, 3, 23, 59, 59)
    tuesday_ts = datetime(2025, 3, 4)
    records = [
        (1, monday_ts, "INFO"),
        (2, monday_ts, "INFO"),
        (3, monday_ts, None),
        (4, monday_ts, "ERROR"),
        (5, tuesday_ts, "INFO"),
    ]
    rows = [
        (record_id, ts, None, "t", level, "app", "m", monday_ts)
        for record_id, ts, level in [*records, (6, None, "INFO")]
    ]
    log = RetainedLog(spark, str(tmp_path))
    log.load(create_df(spark, rows[:1] * 2, "log_records"))
    log.expire(TUESDAY)
    assert log.records().isEmpty()
    for _ in range(2):
        log.load(create_df(spark, rows[1:], "log_records"))
    with stopping_at(FileSystemClient, "rename"):
        log.expire(TUESDAY)
    for cutoff in (MONDAY, TUESDAY, TUESDAY):
        log.expire(cutoff)
    assert sorted(collect_tuples(log.records(), "record_id")) == [(4,), (5,), (6,)]
    assert to_multiset(collect_tuples(log.summary())) == to_multiset(
        [(MONDAY, None, "INFO", 2), (MONDAY, None, None, 1)]
    )
    log.expire(date(2030, 1, 1), kept_levels=[])
    assert collect_tuples(log.records(), "record_id") == [(6,)]


def test_latest_reports_upsert_is_independent_of_load_order(
    spark, odd_tables, tmp_path
):
    runs_df = read_table(spark, odd_tables, "report_runs")
    lines_df = read_table(spark, odd_tables, "report_lines")
    latest_reports = LatestReports(spark, str(tmp_path))
    latest_reports.load(runs_df.filter("report_id >= 70"), lines_df)
    rows_before_failure = to_multiset(latest_reports.read().collect())
    with stopping_at(FileSystemClient, "rename"):
        latest_reports.load(runs_df, lines_df)
    assert to_multiset(latest_reports.read().collect()) == rows_before_failure
    for batch_df in (
        runs_df.filter("report_id < 70"),
        runs_df.filter("report_id >= 70"),
    ):
        latest_reports.load(batch_df, lines_df)
    assert_matches_sql(
        latest_reports.read(), odd_tables, saved_reports.UPSERT_LATEST_REPORTS_SQL
    )


@pytest.mark.usefixtures("large_data_plans")
def test_archive_preserves_multiline_events_and_overwrites_partition_on_rerun(
    spark, tmp_path
):
    lines_by_file = {
        "a.2025-03-03.0.log": [
            "banner",
            "10:00 ERROR a",
            "\tat trace",
            "",
            "12:00 INFO d",
        ],
        "b.2025-03-03.0.log": ["10:00 INFO b", "11:00 INFO c"],
        "b.2025-03-04.0.log": ["09:00 INFO next day"],
        "b.log": ["09:00 INFO undated"],
    }
    lines_df = create_df(
        spark,
        [
            (name, *line)
            for name, lines in lines_by_file.items()
            for line in enumerate(lines)
        ],
        LINE_SCHEMA,
    )
    archive = DailyArchive(spark, str(tmp_path))

    def read_archived_lines():
        return {
            day: read_file_lines(*list_data_files(folder))
            for day, folder in archive.days.folders().items()
        }

    archive.load(lines_df.filter("source_file LIKE 'b%'"))
    archive.load(lines_df.filter("source_file LIKE '%03-03%'"))
    assert read_archived_lines() == {
        "2025-03-03": [
            "banner",
            "10:00 ERROR a",
            "\tat trace",
            "",
            "10:00 INFO b",
            "11:00 INFO c",
            "12:00 INFO d",
        ],
        "2025-03-04": ["09:00 INFO next day"],
    }
    assert collect_tuples(archive.undated.read(), "line") == [("09:00 INFO undated",)]


def test_saved_rankings_are_sorted_and_malformed_lines_quarantined(spark, tmp_path):
    runs_df = create_df(
        spark,
        [(7, "interval_errors", "h", MONDAY, datetime(2025, 3, 4), True)],
        "report_runs",
    )
    lines = ["b,2,2,", "label,count,payloads", "c,10,x", "a,2,y"]
    lines_df = create_df(
        spark, [(7, *line) for line in enumerate(lines, 1)], "report_lines"
    )
    rank_saved_reports(runs_df, lines_df, str(tmp_path / "out"))
    assert read_file_lines(tmp_path / "out/rankings/7.0.txt") == [
        "10,c,x",
        "2,a,y",
        "2,b,2,",
    ]
    assert collect_tuples(spark.read.parquet(str(tmp_path / "out/quarantine"))) == [
        (7, 2, "label,count,payloads")
    ]
