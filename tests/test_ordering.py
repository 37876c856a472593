"""Test that block-wise running values match Spark window functions and that skewed groups span partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loglens.operators.ordering import OrderedGroups, top_n_per_group
from tests.helpers import to_multiset, create_df, get_executed_plan, collect_tuples

pytestmark = pytest.mark.usefixtures("large_data_plans")


@pytest.fixture
def rows(spark):
    rng = random.Random(0)
    data = [
        (key, number, rng.randrange(100) if rng.random() < 0.05 else None)
        for key, size in {"hot": 900, "a": 30, "b": 2}.items()
        for number in range(-size // 2, size // 2)
        if rng.random() < 0.93
    ]
    return create_df(
        spark, rng.sample(data, len(data)), "key string, number long, value long"
    )


@pytest.mark.parametrize("blocks", ["by number", "by sorting"])
def test_running_values_match_window_functions(rows, blocks):
    if blocks == "by number":
        groups = OrderedGroups.by_number(rows, ["key"], "number", block_bits=2)
    else:
        groups = OrderedGroups.by_sorting(rows, ["key"], ["number"])
    window = Window.partitionBy("key").orderBy("number")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    value = F.col("value")
    for actual_df, expected_col in [
        (groups.with_position("x"), F.row_number().over(window)),
        (groups.with_position("x", few_groups=True), F.row_number().over(window)),
        (
            groups.with_total_before("x", value),
            F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
        ),
        (groups.with_latest("x", value), F.last(value, ignorenulls=True).over(window)),
        (
            groups.with_previous("x", value),
            F.last(value, ignorenulls=True).over(preceding_window),
        ),
    ]:
        assert to_multiset(actual_df.collect()) == to_multiset(
            rows.withColumn("x", expected_col).collect()
        )


def test_consecutive_runs_span_block_boundaries(rows):
    existing_pairs = set(collect_tuples(rows, "key", "number"))
    for row in (
        OrderedGroups.by_number(rows, ["key"], "number", block_bits=2)
        .with_run_start("start")
        .collect()
    ):
        assert all(
            (row.key, number) in existing_pairs
            for number in range(row.start, row.number + 1)
        )
        assert (
            row.start <= row.number and (row.key, row.start - 1) not in existing_pairs
        )


def test_by_sorting_balances_skewed_group_across_partitions(rows):
    numbered_df = OrderedGroups.by_sorting(rows, ["key"], ["number"]).with_position()
    partition_sizes = Counter(
        row.task
        for row in numbered_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert len(partition_sizes) == 8
    assert max(partition_sizes.values()) < 1.3 * partition_sizes.total() / 8


def test_top_n_applies_partial_limit_before_shuffle(rows):
    assert "3, Partial" in get_executed_plan(
        top_n_per_group(rows, ["key"], ["number"], 3)
    )
