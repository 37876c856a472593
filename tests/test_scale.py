"""Scalability tests covering column pruning, shuffle counts and data skew handling."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loglens.operators import segments, skew
from loglens.queries.catalog import QUERIES, STATEMENTS
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    get_executed_plan,
    spark_settings,
)

pytestmark = pytest.mark.usefixtures("large_data_plans")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(0, 4000, numPartitions=40).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(segments, "MAX_IN_MEMORY_RANGES", 0)


def assert_equal_and_not_skewed(actual_df, expected_df):
    actual_rows = actual_df.withColumn("task", F.spark_partition_id()).collect()
    assert to_multiset(row[:-1] for row in actual_rows) == to_multiset(
        expected_df.collect()
    )
    assert max(to_multiset(row.task for row in actual_rows).values()) < 0.3 * len(
        actual_rows
    )


def test_group_totals_avoid_partition_skew(skewed):
    totals_df = skew.with_group_totals(
        skewed, ["key"], "id", least=(F.min, "id"), size=(F.sum, F.lit(1))
    )
    window = Window.partitionBy("key")
    assert_equal_and_not_skewed(
        totals_df,
        skewed.select("key", "id", F.min("id").over(window), F.count("*").over(window)),
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_non_broadcast_lookup_join_avoids_partition_skew(spark, skewed, how):
    lookup_df = spark.range(0, 4000, 3).selectExpr("id AS key", "-id AS value")
    joined_df = skew.join_lookup(skewed, lookup_df, "key", how)
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert_equal_and_not_skewed(
        joined_df, skewed.join(lookup_df, "key", how).select(joined_df.columns)
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name",
    [
        "interval_boundary_audit",
        "interval_overlap_audit",
        "stream_error_interval_ranking",
        "incident_log_summary",
        "incremental_daily_report",
        "load_saved_reports",
        "upsert_latest_reports",
    ],
)
def test_queries_match_sql_above_all_size_thresholds(spark, odd_tables, name):
    assert_matches_sql(QUERIES[name](spark, odd_tables), odd_tables, STATEMENTS[name])


@pytest.mark.parametrize(
    ("name", "columns", "pushed_filter", "shuffles"),
    [
        ("level_summary", "line", "", 1),
        ("match_pattern", "source_file,line_no,line", "", 0),
        ("assign_hits_to_intervals", "source_file,line_no,line", "", 0),
        ("approx_distinct_payloads", "line", "", 1),
        (
            "daily_top_error_intervals",
            "source_file,host,line",
            "StringContains(line,ERROR)",
            3,
        ),
        ("error_spikes", "record_id,ts,host,level", "EqualTo(level,ERROR)", 3),
        ("inject_pattern", "record_id,message", "", 0),
    ],
)
def test_plan_has_single_pruned_scan_and_expected_shuffles(
    spark, small_tables, name, columns, pushed_filter, shuffles
):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = re.sub(
            "#[0-9]+L?", "", get_executed_plan(QUERIES[name](spark, small_tables))
        )
    assert re.findall(r"FileScan parquet \[(.*?)\]", plan) == [columns]
    assert pushed_filter in plan
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert (
        plan.count("regexp_extract_all") <= 1
        and plan.count("RLIKE(substring_index(line") <= 1
    )
