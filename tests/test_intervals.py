"""Test that every interval assignment strategy selects the first listed interval containing the time."""

import random

import pytest

from loglens.functions.clock import parse_time_setting
from loglens.operators import intervals, segments, skew
from loglens.operators.intervals import assign_interval
from loglens.settings import CLOSED_ENDS, LEVEL_INTERVALS
from tests.helpers import to_multiset, create_df, get_executed_plan, collect_tuples

# Includes the boundaries of the day and of the first fine and coarse buckets, plus adjacent microseconds.
BOUNDS = [
    "00:00",
    "00:00:04.194304",
    "01:11:34.967296",
    "01:11:34.967297",
    "10:00",
    "10:00:00.000001",
]
BOUNDS += ["10:00:00.000002", "10:00:03", "11:44:27.999", "18:30", "23:59:59.999999"]

PLANS = {
    "inline": [(intervals, "MAX_INLINE_INTERVALS", 100)],
    "cut in memory": [],
    "cut on Spark and salted": [
        (segments, "MAX_IN_MEMORY_RANGES", 0),
        (skew, "MAX_BROADCAST_BYTES", 0),
        (skew, "HOT_KEY_ROWS", 3),
    ],
}


def find_first_matching_interval(time, pairs, closed):
    includes_start, includes_end = CLOSED_ENDS[closed]
    for interval_id, pair in enumerate(pairs):
        start, end = map(parse_time_setting, pair)
        if start < end and (
            start < time < end
            or (includes_start and time == start)
            or (includes_end and time == end)
        ):
            return interval_id
    return None


@pytest.mark.parametrize("closed", CLOSED_ENDS)
@pytest.mark.parametrize("plan", PLANS)
def test_interval_assignment_matches_linear_search(spark, monkeypatch, plan, closed):
    for override in PLANS[plan]:
        monkeypatch.setattr(*override)
    rng = random.Random(closed)
    starts = [rng.randrange(len(BOUNDS)) for _ in range(24)]
    pairs = [
        (BOUNDS[start], BOUNDS[(start + rng.choice([0, 1, 1, 2, 4])) % len(BOUNDS)])
        for start in starts
    ]
    times = [
        parse_time_setting(bound) + offset
        for bound in BOUNDS
        for offset in (-1, 0, 0, 1)
    ]
    times += [rng.randrange(86_400_000_000) for _ in range(200)]

    df = create_df(spark, [(time,) for time in [*times, None]], "time_us long")
    assigned_df = assign_interval(df, pairs, closed, keep_unmatched=True)
    expected = [
        (time, find_first_matching_interval(time, pairs, closed)) for time in times
    ]
    assert to_multiset(
        collect_tuples(assigned_df, "time_us", "interval_id")
    ) == to_multiset([*expected, (None, None)])


def test_default_intervals(spark):
    df = create_df(
        spark,
        [(parse_time_setting(text),) for text in ("11:44:28.231", "11:44:32.134")],
        "time_us long",
    )
    assigned_df = assign_interval(df, LEVEL_INTERVALS)
    assert collect_tuples(assigned_df, "interval_id", "interval_label") == [
        (1, "11:44:28 - 11:44:28.999")
    ]


def test_long_interval_list_uses_broadcast_join_without_shuffle(spark):
    minute_intervals = [
        (f"10:{minute:02d}", f"10:{minute + 1:02d}") for minute in range(59)
    ]
    plan = get_executed_plan(
        assign_interval(spark.range(10).toDF("time_us"), minute_intervals)
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_empty_interval_list_returns_no_rows(spark):
    assert assign_interval(spark.range(10).toDF("time_us"), []).isEmpty()


@pytest.mark.parametrize(
    ("pairs", "closed"), [([("10:00", "noon")], "both"), ([("10:00", "11:00")], "open")]
)
def test_rejects_invalid_interval_settings(spark, pairs, closed):
    with pytest.raises(ValueError):
        assign_interval(spark.range(1).toDF("time_us"), pairs, closed)
