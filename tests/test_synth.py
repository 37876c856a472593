"""Synthetic logs match the configured format and distributions, and are independent of partitioning."""

import math
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest

from loglens.operators import synth
from loglens.operators.lines import match_pattern
from loglens.operators.reports import level_counts
from loglens.plans.shards import generate_logs, generate_runs
from loglens.queries import synthetic
from loglens.settings import (
    DESIGNATED_PATTERN,
    LEVEL_RANGES,
    GeneratorSettings,
    PatternTemplate,
)
from loglens.sources.shards import read_logs
from loglens.sources.tables import read_table
from tests.helpers import to_multiset, read_file_lines, read_table_rows, collect_tuples

START = datetime(2025, 3, 3, 23, 59, 55)
LEVEL_SHARES = {"ERROR": 0.01, "WARN": 0.19, "DEBUG": 0.1, "INFO": 0.7}


def assert_distribution(values, probabilities):
    counts = Counter(values)
    total = counts.total()
    assert set(counts) <= set(probabilities)
    for value, p in probabilities.items():
        assert (
            abs(counts[value] - total * p) <= 5 * math.sqrt(total * p * (1 - p)) + 1
        ), value


def uniform_distribution(values):
    return dict.fromkeys(values, 1 / len(values))


def test_random_draws_are_uniform_and_levels_match_ranges(spark, small_tables):
    rows = synthetic.assign_levels(spark, small_tables).collect()
    assert_distribution(
        (int(row.draw * 10) for row in rows), uniform_distribution(range(10))
    )
    assert_distribution((row.level for row in rows), LEVEL_SHARES)
    assert all(
        LEVEL_RANGES[row.level][0] <= row.draw <= LEVEL_RANGES[row.level][1]
        for row in rows
    )


def test_lower_overlapping_range_takes_precedence_and_gaps_default_to_info(spark):
    ranges = {
        "WARN": (0.5, 0.2),
        "ERROR": (0, 0.3),
        "DEBUG": (0.6, 0.7),
        "INFO": (0.9, 1),
    }
    rows = synth.assign_levels(spark.range(20_000), ["id"], ranges).collect()
    assert_distribution(
        (row.level for row in rows),
        {"ERROR": 0.3, "WARN": 0.2, "DEBUG": 0.1, "INFO": 0.4},
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"step_ms": -1},
        {"len_span": 0},
        {"frequency": 1.5},
        {"ranges": {"ERROR": (0, 1)}},
        {"ranges": {**LEVEL_RANGES, "ERROR": (0, 0.005, 0.01)}},
        {"ranges": {**LEVEL_RANGES, "ERROR": (0.4, 0.5)}},
        {"ranges": {**LEVEL_RANGES, "ERROR": (0.3, 0.2)}},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        GeneratorSettings(**wrong)


def test_pattern_injection_preserves_original_message_text(spark, small_tables):
    records = read_table_rows(small_tables, "log_records")
    original_messages = {record["record_id"]: record["message"] for record in records}
    rows = collect_tuples(synthetic.inject_pattern(spark, small_tables))
    assert (len(rows), len(set(rows))) == (len(records), len(original_messages))
    for record_id, instance, message in rows:
        original = original_messages[record_id]
        if instance is None:
            assert message == original
        else:
            assert re.fullmatch(DESIGNATED_PATTERN, instance)
            assert (
                message
                == original[: len(original) // 2]
                + instance
                + original[len(original) // 2 :]
            )
    injection_flags = [
        bool(instance) for _, instance, message in set(rows) if message is not None
    ]
    assert_distribution(injection_flags, {True: 0.07, False: 0.93})
    assert_distribution(
        (len(instance) // 3 for _, instance, _ in set(rows) if instance),
        uniform_distribution(range(5, 16)),
    )


def test_custom_repeating_pattern_can_be_injected_and_matched(spark):
    pattern = "(id-[0-9][0-9]|[x-z|]){2,3}"
    input_df = spark.range(300).selectExpr("id", "'' AS text")
    injected_df = synth.inject_pattern(
        input_df, "text", ["id"], PatternTemplate.from_regex(pattern), frequency=1.0
    )
    assert (
        match_pattern(injected_df, pattern, "text")
        .filter("instances = array(instance)")
        .count()
        == 300
    )
    with pytest.raises(ValueError):
        PatternTemplate.from_regex("a+b*")


def test_messages_are_printable_tokens_of_even_length(spark):
    settings = GeneratorSettings(min_len=3, frequency=0)
    messages = [
        row.message
        for row in synth.synthesize_logs(spark, 5000, START, settings).collect()
    ]
    assert len(set(messages)) == 5000
    assert_distribution(map(len, messages), uniform_distribution(range(12, 61, 2)))
    assert_distribution(
        map(ord, "".join(messages)), uniform_distribution(range(33, 127))
    )


def test_records_are_deterministic_per_seed_regardless_of_partitioning(
    spark, monkeypatch
):
    def generate_records(seed):
        return collect_tuples(
            synth.synthesize_logs(spark, 200, START, GeneratorSettings(seed=seed))
        )

    baseline = generate_records(1)
    monkeypatch.setattr(synth, "RECORDS_PER_TASK", 7)
    assert generate_records(1) == baseline
    assert not set(generate_records(2)) & set(baseline)


def test_generated_shards_roll_over_at_midnight_and_size_limit(spark, small_tables):
    rows = sorted(synthetic.generate_log_shards(spark, small_tables).collect())
    assert [row.record_id for row in rows] == list(
        range(len(read_table_rows(small_tables, "log_records")))
    )
    bytes_by_date = Counter()
    for row in rows:
        ts = START + timedelta(milliseconds=10 * row.record_id)
        assert re.fullmatch(
            rf"{ts.time().isoformat('milliseconds')} \[main\] [A-Z ]{{5}} app - [!-~]+",
            row.line,
        )
        assert (row.log_date, row.shard) == (
            ts.date(),
            bytes_by_date[row.log_date] // 102400,
        )
        bytes_by_date[row.log_date] += len(row.line) + 1
    assert_distribution((row.line.split()[2] for row in rows), LEVEL_SHARES)
    assert_distribution(
        (bool(re.search(DESIGNATED_PATTERN, row.line)) for row in rows),
        {True: 0.07, False: 0.93},
    )


def test_generated_logs_are_valid_report_input(spark, tmp_path):
    output_dir = tmp_path / "logs"
    rows = sorted(
        generate_logs(spark, str(output_dir), 900, START, max_bytes=8000).collect()
    )
    paths = [
        output_dir / f"app.{day}.{shard}.log"
        for day, shard in sorted({(row.log_date, row.shard) for row in rows})
    ]
    assert read_file_lines(*paths) == [row.line for row in rows]
    assert dict(
        collect_tuples(level_counts(read_logs(spark, str(output_dir))))
    ) == Counter(row.line.split()[2] for row in rows)


def test_generate_runs_applies_defaults_and_limits_and_rejects_invalid_runs(
    spark, odd_tables, tmp_path, monkeypatch
):
    runs_df = read_table(spark, odd_tables, "synth_settings")
    rows = sorted(generate_runs(runs_df, str(tmp_path / "rejected")).collect())
    rows_by_run = {
        run_id: [row for row in rows if row.run_id == run_id]
        for run_id in {row.run_id for row in rows}
    }
    assert {
        run_id: [row.record_no for row in run_rows]
        for run_id, run_rows in rows_by_run.items()
    } == {
        1: list(range(120)),
        2: list(range(30)),
        6: list(range(25_000)),
    }
    assert sorted(
        collect_tuples(spark.read.parquet(str(tmp_path / "rejected")), "run_id")
    ) == [(3,), (4,)]
    assert rows_by_run[1][-1].ts == datetime(2025, 3, 9, 2, 0, 59)
    assert all(
        re.fullmatch(f"[!-~]{{6}}{DESIGNATED_PATTERN}[!-~]{{6}}", row.message)
        for row in rows_by_run[2]
    )
    assert_distribution(
        (len(row.message) for row in rows_by_run[6]), uniform_distribution([12, 14])
    )
    assert_distribution((row.level for row in rows), LEVEL_SHARES)

    monkeypatch.setattr(synth, "RECORDS_PER_CHUNK", 17)
    assert to_multiset(
        synthetic.synthesize_logs(spark, odd_tables).collect()
    ) == to_multiset(rows)
