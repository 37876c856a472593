"""Tests that sketch and sampling estimates are within tolerance of the exact values."""

import math
import re
from collections import Counter
from datetime import datetime

import pytest

from loglens.operators.payloads import estimate_distinct_payloads
from loglens.operators.sampling import sample_by_level
from loglens.plans.instances import DailyInstanceSketches
from loglens.queries import lines, records
from loglens.queries import sql_parts as sql
from loglens.settings import DESIGNATED_PATTERN
from loglens.sources.tables import read_table
from tests.helpers import create_df, run_sql, collect_tuples, read_distinct_records


@pytest.fixture(params=["small_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.03, abs=1)


def test_distinct_payloads(spark, tables):
    hits = sql.interval_hits(sql.named_interval_list("hours"))
    _, exact = run_sql(
        tables,
        f"SELECT interval_id, level, count(*), count(DISTINCT payload) FROM {hits} GROUP BY ALL",
    )
    expected = [
        (*group, approx_estimate(n_distinct)) for *group, n_distinct in sorted(exact)
    ]
    assert (
        sorted(collect_tuples(lines.approx_distinct_payloads(spark, tables)))
        == expected
    )


def test_distinct_payloads_when_cardinality_far_exceeds_sketch_size(spark):
    high_cardinality_df = spark.range(600_000).selectExpr(
        "concat('10:30 INFO p', id DIV 2) AS line"
    )
    assert collect_tuples(
        estimate_distinct_payloads(high_cardinality_df, [("10:00", "11:00")])
    ) == [(0, "INFO", 600_000, approx_estimate(300_000))]


def test_weekly_distinct_instances(spark, tables):
    daily_instances = {
        (record["ts"].date(), match[0])
        for record in read_distinct_records(tables)
        if record["ts"]
        for match in re.finditer(DESIGNATED_PATTERN, record["message"] or "")
    }

    def expected_distinct_count(last_day, window_days):
        return approx_estimate(
            len(
                {
                    instance
                    for day, instance in daily_instances
                    if 0 <= (last_day - day).days < window_days
                }
            )
        )

    expected = [
        (day, expected_distinct_count(day, 1), expected_distinct_count(day, 7))
        for day in sorted({day for day, _ in daily_instances})
    ]
    assert (
        sorted(collect_tuples(records.approx_weekly_distinct_instances(spark, tables)))
        == expected
    )


def test_daily_sketches_handle_late_and_duplicate_records(spark, tmp_path):
    sketches = DailyInstanceSketches(spark, str(tmp_path))
    for batch in ([(1, "A"), (2, "A")], [(1, "A"), (1, "B")]):
        rows = [(datetime(2025, 3, day), f"{letter}7k" * 5) for day, letter in batch]
        sketches.add(create_df(spark, rows, "ts timestamp_ntz, message string"))
    assert [row[1:] for row in sorted(collect_tuples(sketches.weekly_distinct()))] == [
        (2, 2),
        (1, 2),
    ]


def test_stratified_sample_keeps_all_errors_and_weights_other_levels(
    spark, medium_tables
):
    records_by_id = {
        record["record_id"]: record for record in read_distinct_records(medium_tables)
    }
    weights = {
        record_id: {"ERROR": 1, "WARN": 10}.get(record["level"], 100)
        for record_id, record in records_by_id.items()
    }
    sample = records.sample_logs_by_level(spark, medium_tables).collect()
    assert len({row.record_id for row in sample}) == len(sample)
    for row in sample:
        assert row[1:] == (
            *map(records_by_id[row.record_id].get, ("ts", "level", "message")),
            weights[row.record_id],
        )
    sampled_counts = Counter(row.weight for row in sample)
    for weight, n in Counter(weights.values()).items():
        assert abs(sampled_counts[weight] - n / weight) <= 5 * math.sqrt(
            n / weight * (1 - 1 / weight)
        )


def test_sampling_decision_is_independent_of_other_rows(spark, odd_tables):
    records_df = read_table(spark, odd_tables, "log_records")
    subset_sample = sample_by_level(
        records_df.filter("record_id > 300").repartition(3)
    ).collect()
    assert set(subset_sample) == {
        row for row in sample_by_level(records_df).collect() if row.record_id > 300
    }
