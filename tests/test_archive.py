"""Tests that the daily archive orders edge-case rows correctly and minimizes shuffle volume."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from loglens.operators import lines as line_operators
from loglens.plans.shards import DailyArchive
from tests.helpers import (
    to_multiset,
    list_data_files,
    read_file_lines,
    create_df,
    recording_shuffles,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("large_data_plans")

LINE_SCHEMA = "source_file string, line_no long, line string"
MONDAY = date(2025, 3, 3)
A, B = "a.2025-03-03.0.log", "b.2025-03-03.0.log"


def generate_lines(spark, count):
    """Generate poorly compressible synthetic log lines spanning three days. One in twenty has no timestamp."""
    row_id = F.col("id")
    time = F.format_string("%02d:%02d:%02d", row_id % 24, row_id % 59, row_id % 53)
    text_parts = [F.sha2((row_id * 4 + part).cast("string"), 512) for part in range(4)]
    return spark.range(0, count, numPartitions=4).select(
        F.format_string("app.2025-03-0%d.0.log", row_id % 3 + 3).alias("source_file"),
        row_id.alias("line_no"),
        F.concat_ws(" ", F.when(row_id % 20 > 0, time), *text_parts).alias("line"),
    )


def read_archived_lines(archive):
    return {
        day: read_file_lines(*list_data_files(partition_dir))
        for day, partition_dir in archive.days.folders().items()
    }


def test_orders_lines_with_nulls_duplicates_and_gaps(spark, tmp_path):
    # These malformed rows are synthetic test data.
    rows = [
        (A, -1, "banner"),
        (A, 1, "10:00 ERROR a"),
        (A, 2, None),
        (A, 200_000, "\tat trace"),
        (A, 200_001, "09:00 INFO earlier"),
        (A, 2**63 - 1, "24:00 no time"),
        (A, None, "08:00 INFO no number"),
        (B, 1, "10:00 INFO b"),
        (B, 2, ""),
        (B, 3, "11:00 INFO one text"),
        (B, 3, "11:00 INFO another text"),
        ("b.2025-02-30.0.log", 1, "08:00 INFO no such day"),
        (None, 1, "08:00 INFO no file"),
    ]
    archive = DailyArchive(spark, str(tmp_path))
    positions = archive.load(create_df(spark, rows * 2, LINE_SCHEMA))

    sort_keys = [
        (0, A, -1),
        (9, A, 200_001),
        (9, A, 2**63 - 1),
        (10, A, 1),
        (10, A, 2),
        (10, A, 200_000),
    ]
    sort_keys += [(10, B, 1), (10, B, 2), (11, B, 3), (11, B, 3)]
    expected = [
        (MONDAY, position, hour * 3_600_000_000, *key)
        for position, (hour, *key) in enumerate(sort_keys, 1)
    ]
    assert sorted(collect_tuples(positions)) == expected
    (texts,) = read_archived_lines(archive).values()
    assert texts[:6] == [
        "banner",
        "09:00 INFO earlier",
        "24:00 no time",
        "10:00 ERROR a",
        "",
        "\tat trace",
    ]
    assert texts[6:8] == ["10:00 INFO b", ""]
    assert sorted(texts[8:]) == ["11:00 INFO another text", "11:00 INFO one text"]
    assert sorted(collect_tuples(archive.undated.read(), "line")) == [
        ("08:00 INFO no file",),
        ("08:00 INFO no such day",),
    ]


@pytest.mark.parametrize("rows", [[], [("app.log", 1, "10:00 INFO undated")]])
def test_archive_is_empty_without_dated_lines(spark, tmp_path, rows):
    archive = DailyArchive(spark, str(tmp_path))
    assert collect_tuples(archive.load(create_df(spark, rows, LINE_SCHEMA))) == []
    assert read_archived_lines(archive) == {}


def test_numbers_lines_without_extra_shuffle(spark, tmp_path):
    count = 30_000
    positions = DailyArchive(spark, str(tmp_path)).load(generate_lines(spark, count))
    with recording_shuffles(spark) as shuffle_sizes:
        numbered_rows = collect_tuples(positions, "log_date", "position")
    assert sorted(numbered_rows) == [
        (date(2025, 3, day), n + 1) for day in (3, 4, 5) for n in range(count // 3)
    ]
    assert sum(shuffle_sizes) < count


def test_shuffle_volume_is_close_to_single_repartition(spark, tmp_path):
    lines = generate_lines(spark, 30_000)
    with recording_shuffles(spark) as baseline_sizes:
        lines.repartition(8, "line_no").write.format("noop").mode("append").save()
    with recording_shuffles(spark) as shuffle_sizes:
        DailyArchive(spark, str(tmp_path)).load(lines)
    assert sum(shuffle_sizes) < 1.3 * sum(baseline_sizes)


def test_distinct_texts_with_same_line_number_are_each_archived_once(spark, tmp_path):
    # These conflicting rows are synthetic test data.
    rows = [
        (A, 1, "09:00 INFO a"),
        (A, 2, "cut"),
        (A, 2, "10:00 INFO b"),
        (A, 2, "11:00 INFO c"),
    ]
    archive = DailyArchive(spark, str(tmp_path))
    archive.load(create_df(spark, rows * 2, LINE_SCHEMA))
    assert sorted(read_archived_lines(archive)["2025-03-03"]) == sorted(
        line for _, _, line in rows
    )


def test_deduplicates_heavily_duplicated_lines_before_shuffle(spark, tmp_path):
    n_copies = 50_000
    hot_lines = create_df(
        spark, [(A, 10_000, "\tat first"), (A, 10_001, "10:00 ERROR b")], LINE_SCHEMA
    )
    unique_lines = create_df(
        spark,
        [(A, 1, "09:00 ERROR a"), (A, 20_000, "\tat second"), (B, 1, "09:30 INFO c")],
        LINE_SCHEMA,
    )
    lines = (
        spark.range(n_copies)
        .crossJoin(F.broadcast(hot_lines))
        .drop("id")
        .unionByName(unique_lines)
    )
    archive = DailyArchive(spark, str(tmp_path))
    with recording_shuffles(spark) as shuffle_sizes:
        archive.load(lines)
    assert read_archived_lines(archive) == {
        "2025-03-03": [
            "09:00 ERROR a",
            "\tat first",
            "09:30 INFO c",
            "10:00 ERROR b",
            "\tat second",
        ]
    }
    assert sum(shuffle_sizes) < n_copies


def test_split_isolates_only_heaviest_line_ranges_and_preserves_all_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(line_operators, "CROWDED_ROWS", 2)
    monkeypatch.setattr(line_operators, "MAX_CROWDED_STRETCHES", 1)
    heavy_rows = [(B, 1, "b")] * 4
    remaining_rows = [(A, 1, "a")] * 3 + [
        (B, 9_000, "c"),
        (None, 1, "d"),
        (B, None, "e"),
    ]
    heavy_df, remaining_df = line_operators.split_duplicate_heavy_lines(
        create_df(spark, heavy_rows + remaining_rows, LINE_SCHEMA)
    )
    assert (collect_tuples(heavy_df), to_multiset(collect_tuples(remaining_df))) == (
        heavy_rows,
        to_multiset(remaining_rows),
    )
