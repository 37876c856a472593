"""Streaming jobs converge to the batch result despite out-of-order rows and micro-batch replay after a failure."""

import os
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loglens.queries import streams
from loglens.sources.files import FileSystemClient
from loglens.sources.shards import stream_logs
from loglens.sources.stored import AppendOnlyTable
from loglens.sources.tables import read_interval_list, stream_table
from loglens.streaming.errors import ErrorBursts, WarningErrorPairs
from loglens.streaming.job import DEFAULT_STATE_PARTITIONS
from loglens.streaming.landing import PatternAlerts, RecordIngest
from loglens.streaming.reports import (
    ErrorIntervalRanking,
    IntervalLevelCounts,
    LevelReport,
)
from loglens.streaming.windows import ErrorRateAlerts, MinuteLevelWindows
from tests.helpers import (
    assert_matches_sql,
    list_data_files,
    create_df,
    spark_settings,
    stopping_at,
    collect_tuples,
    read_distinct_records,
    write_shard,
)

MIDNIGHT = datetime(2025, 3, 4)


class StreamFeeder:
    """Feeds a table to a streaming job in three batches, as Parquet files or text shards."""

    def __init__(self, spark, data_dir, folder):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder

    def run(self, job_class, table_name, as_text=False, **options):
        """Process batch one, fail between writing and checkpointing batch two, then restart with batch three."""

        class FailingJob(job_class):
            def store(self, batch_df, batch_id):
                super().store(batch_df, batch_id)
                raise OSError("stopped")

        rows = pq.read_table(f"{self.data_dir}/{table_name}.parquet")
        batch_size = len(rows) // 3
        job_args = self.spark, str(self.folder / "job")
        job_class(*job_args, **options).catch_up(
            self._deliver(table_name, rows[:batch_size], "first", as_text)
        )
        with pytest.raises(StreamingQueryException, match="stopped"):
            FailingJob(*job_args, **options).catch_up(
                self._deliver(
                    table_name, rows[batch_size:-batch_size], "second", as_text
                )
            )
        job = job_class(*job_args, **options)
        job.catch_up(self._deliver(table_name, rows[-batch_size:], "third", as_text))
        return job

    def _deliver(self, table_name, rows, batch_name, as_text):
        if as_text:
            write_shard(
                self.folder / f"logs/{batch_name}/app.log", rows["line"].to_pylist()
            )
            return stream_logs(self.spark, str(self.folder / "logs"))
        (self.folder / f"{table_name}.parquet").mkdir(exist_ok=True)
        pq.write_table(rows, self.folder / f"{table_name}.parquet/{batch_name}.parquet")
        return stream_table(self.spark, str(self.folder), table_name)


@pytest.fixture
def feed(spark, odd_tables, tmp_path):
    return StreamFeeder(spark, odd_tables, tmp_path)


def test_level_report(feed, odd_tables):
    job = feed.run(LevelReport, "log_lines", as_text=True)
    assert_matches_sql(job.result(), odd_tables, streams.STREAM_LEVEL_REPORT_SQL)


def test_interval_level_counts(spark, feed, odd_tables):
    job = feed.run(
        IntervalLevelCounts,
        "log_lines",
        True,
        intervals=read_interval_list(spark, odd_tables, "minutes"),
    )
    assert_matches_sql(
        job.result(), odd_tables, streams.STREAM_INTERVAL_LEVEL_COUNTS_SQL
    )


def test_error_interval_ranking(spark, feed, odd_tables):
    job = feed.run(
        ErrorIntervalRanking,
        "log_lines",
        True,
        intervals=read_interval_list(spark, odd_tables, "watch"),
    )
    assert_matches_sql(
        job.result(), odd_tables, streams.STREAM_ERROR_INTERVAL_RANKING_SQL
    )


def test_pattern_alerts(feed, odd_tables):
    assert_matches_sql(
        feed.run(PatternAlerts, "log_lines").result(),
        odd_tables,
        streams.STREAM_PATTERN_ALERTS_SQL,
    )


def test_each_record_is_ingested_or_quarantined_exactly_once(feed, odd_tables):
    job = feed.run(RecordIngest, "log_records")
    assert_matches_sql(job.result(), odd_tables, streams.STREAM_INGEST_RECORDS_SQL)
    written_ids = collect_tuples(job.table.read(), "record_id") + collect_tuples(
        job.quarantine.read(), "record_id"
    )
    assert sorted(written_ids) == sorted(
        (record["record_id"],) for record in read_distinct_records(odd_tables)
    )
    assert set(collect_tuples(job.quarantine.read(), "reason")) == {
        ("missing time",),
        ("unknown level",),
    }


def test_minute_windows_store_all_late_rows_separately(feed, odd_tables):
    job = feed.run(MinuteLevelWindows, "log_records")
    assert_matches_sql(
        job.result(), odd_tables, streams.STREAM_MINUTE_LEVEL_WINDOWS_SQL
    )
    assert (
        job.late_rows.read().count()
        == sum(row.n_late for row in job.result().collect())
        > 0
    )


def test_error_rate_alerts(feed, odd_tables):
    job = feed.run(ErrorRateAlerts, "log_records")
    assert_matches_sql(job.result(), odd_tables, streams.STREAM_ERROR_RATE_ALERTS_SQL)


def test_error_bursts(feed, odd_tables):
    assert_matches_sql(
        feed.run(ErrorBursts, "log_records").result(),
        odd_tables,
        streams.STREAM_ERROR_BURSTS_SQL,
    )


def test_warning_error_pairs(feed, odd_tables):
    job = feed.run(WarningErrorPairs, "log_records")
    assert_matches_sql(job.result(), odd_tables, streams.STREAM_WARNING_ERROR_PAIRS_SQL)


def append_stream_records(spark, folder, *records):
    """Append (id, level, seconds after midnight) records to the source and return its streaming DataFrame."""
    rows = [
        (
            record_id,
            MIDNIGHT + timedelta(seconds=offset),
            "h",
            "t",
            level,
            "app",
            "m",
            MIDNIGHT,
        )
        for record_id, level, offset in records
    ]
    create_df(spark, rows, "log_records").write.parquet(
        str(folder / "log_records.parquet"), mode="append"
    )
    return stream_table(spark, str(folder), "log_records")


parametrize_failure_points = pytest.mark.parametrize(
    "stop",
    [(FileSystemClient, "rename"), (AppendOnlyTable, "append")],
    ids=["first", "second"],
)


@parametrize_failure_points
def test_late_error_merges_two_bursts_after_write_failure(spark, tmp_path, stop):
    job = ErrorBursts(spark, str(tmp_path / "job"))
    assert (
        job.catch_up(
            append_stream_records(spark, tmp_path, (1, "ERROR", -50), (2, "ERROR", 50))
        ).count()
        == 2
    )
    stream_df = append_stream_records(
        spark, tmp_path, (3, "ERROR", 0), (1, "ERROR", -50)
    )
    with stopping_at(*stop):
        job.catch_up(stream_df)
    assert collect_tuples(job.catch_up(stream_df), "n") == [(3,)]


@parametrize_failure_points
def test_late_warning_matches_error_across_midnight_after_write_failure(
    spark, tmp_path, stop
):
    job = WarningErrorPairs(spark, str(tmp_path / "job"))
    assert job.catch_up(
        append_stream_records(spark, tmp_path, (1, "ERROR", 4))
    ).isEmpty()
    stream_df = append_stream_records(
        spark, tmp_path, (2, "WARN", -6), (3, "WARN", -7), (1, "ERROR", 4)
    )
    with stopping_at(*stop):
        job.catch_up(stream_df)
    assert collect_tuples(job.catch_up(stream_df)) == [(1, 2, 10_000_000)]


def test_multi_day_burst_extends_in_both_directions(spark, tmp_path):
    hour = 3600
    job = ErrorBursts(spark, str(tmp_path / "job"), gap_us=10 * hour * 10**6)
    job.catch_up(
        append_stream_records(
            spark,
            tmp_path,
            (100, "ERROR", -20 * hour),
            *((n, "ERROR", n * 9 * hour) for n in range(12)),
        )
    )
    assert sorted(
        collect_tuples(
            job.catch_up(
                append_stream_records(spark, tmp_path, (12, "ERROR", 108 * hour))
            ),
            "n",
        )
    ) == [(1,), (13,)]
    merged_df = job.catch_up(
        append_stream_records(
            spark, tmp_path, (101, "ERROR", -11 * hour), (102, "ERROR", -5 * hour)
        )
    )
    assert collect_tuples(merged_df) == [
        ("h", MIDNIGHT - timedelta(hours=20), MIDNIGHT + timedelta(hours=108), 16)
    ]


def test_alerts_are_written_immediately_and_retracted_by_late_rows(spark, tmp_path):
    job = ErrorRateAlerts(
        spark, str(tmp_path / "job"), window_minutes=2, min_rows=2, one_in=2
    )
    job.catch_up(
        append_stream_records(spark, tmp_path, (1, "ERROR", -1), (2, "INFO", 0))
    )
    assert collect_tuples(job.alerts.read(), "window_start", "n", "n_errors") == [
        (MIDNIGHT - timedelta(minutes=1), 2, 1)
    ]
    assert job.catch_up(
        append_stream_records(spark, tmp_path, (3, "INFO", 59))
    ).isEmpty()


def test_pairs_for_skewed_thread_are_distributed_across_tasks(spark, tmp_path):
    job = WarningErrorPairs(spark, str(tmp_path / "job"))
    pairs_df = job.catch_up(
        append_stream_records(
            spark,
            tmp_path,
            *((n, ("WARN", "ERROR")[n % 2], n / 1000) for n in range(2000)),
        )
    )
    assert (
        pairs_df.count()
        == pairs_df.filter("lead_us = (error_id - warning_id) * 1000")
        .distinct()
        .count()
        == 500_500
    )
    assert (
        max(pq.read_metadata(path).num_rows for path in list_data_files(job.pairs.path))
        < 0.3 * 500_500
    )


def test_running_report_processes_new_shards_regardless_of_file_age(spark, tmp_path):
    write_shard(tmp_path / "logs/new.log", ["INFO a"])
    write_shard(tmp_path / "old.log", ["INFO bb"])
    os.utime(tmp_path / "old.log", (86_400, 86_400))
    job = LevelReport(spark, str(tmp_path / "job"))
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        query = job.start(
            stream_logs(spark, str(tmp_path / "logs")), every="100 milliseconds"
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
    try:
        query.processAllAvailable()
        assert collect_tuples(job.result()) == [("INFO", 1, 1)]
        (tmp_path / "old.log").rename(tmp_path / "logs/old.log")
        query.processAllAvailable()
        assert collect_tuples(job.result()) == [("INFO", 2, 2)]
        assert (
            query.recentProgress[0].stateOperators[0].numShufflePartitions
            == DEFAULT_STATE_PARTITIONS
        )
    finally:
        query.stop()
