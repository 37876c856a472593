"""Test column expressions against fixed examples and Python reference implementations."""

import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.functions import clock, layout, shard_names, tokens
from loglens.settings import LEVEL_PATTERN
from tests.helpers import create_df, create_lines_df, collect_tuples

PIECES = [
    " ",
    " ",
    "  ",
    "\t",
    "INFO",
    "WARN",
    "ERROR",
    "DEBUG",
    "IN",
    "E",
    "D",
    "W",
    "x",
    "7",
    "🚀",
    "|",
    "\u2028",
]
random_lines = st.lists(
    st.lists(st.sampled_from(PIECES), max_size=10).map("".join),
    min_size=30,
    max_size=60,
)


def evaluate(spark, column_fn, texts):
    return [
        row[0]
        for row in create_lines_df(spark, texts)
        .select(column_fn(F.col("line")))
        .collect()
    ]


def split_in_python(line, delimiter):
    parts = re.split(delimiter, line)
    while parts and not parts[-1]:
        parts.pop()
    return parts


@pytest.mark.parametrize(
    ("delimiter", "pattern"),
    [
        (" ", LEVEL_PATTERN),
        (" ", "(ERROR)"),
        (" ", "IN|INFO|E"),
        (" ", "^(WARN|ERR.R)"),
        (r"[|\t]", LEVEL_PATTERN),
    ],
)
@settings(max_examples=6, deadline=None, database=None)
@given(texts=random_lines)
def test_tokens_payload_and_hits_match_python_reference(
    spark, delimiter, pattern, texts
):
    def parse_line(line):
        return F.struct(
            tokens.tokenize(line, delimiter),
            tokens.extract_payload(line, delimiter),
            tokens.extract_hit_levels(line, pattern, delimiter),
        )

    for text, actual in zip(texts, evaluate(spark, parse_line, texts), strict=True):
        parts = split_in_python(text, delimiter)
        hits = [match[0] for part in parts if (match := re.search(pattern, part))]
        assert tuple(actual) == (parts, parts[-1] if parts else None, hits)


def test_time_of_day_parsing_is_consistent_between_spark_and_settings(spark):
    valid = {
        "00:00": 0,
        "11:44:27": 42_267_000_000,
        "00:00:01.5": 1_500_000,
        "23:59:59.999999999": 86_399_999_999,
    }
    invalid = [
        "",
        "24:00",
        "1:00",
        "10:60",
        "10:00:60",
        "10:00.5",
        "10:00:00.",
        "10:00:00.0123456789",
        "10:00\n",
    ]
    invalid += ["١٠:٠٠", "10:00Z", " 10:00"]
    assert evaluate(spark, clock.time_of_day, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]
    assert {text: clock.parse_time_setting(text) for text in valid} == valid
    for text in invalid:
        with pytest.raises(ValueError):
            clock.parse_time_setting(text)


def test_time_labels_use_shortest_exact_format(spark):
    labels = {
        "00:00:00.000": "00:00",
        "10:00:10": "10:00:10",
        "10:00:00.5": "10:00:00.500",
        "10:00:00.0001": "10:00:00.000100",
        "10:00:00.000000999": "10:00",
    }
    assert evaluate(
        spark, lambda text: clock.format_time_label(clock.time_of_day(text)), labels
    ) == list(labels.values())


def test_timestamp_functions_ignore_session_time_zone(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 5, 999_999)
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 30)
    ts = F.col("ts")
    minute_start = clock.time_bucket_start(
        clock.time_bucket_index(ts, clock.MINUTE), clock.MINUTE
    )
    df = create_df(spark, [(dst_gap_ts,), (pre_epoch_ts,)], "ts timestamp_ntz")
    assert collect_tuples(
        df, clock.format_time_of_day(ts), clock.to_epoch_us(ts), minute_start
    ) == [
        ("02:30:05.999", 1_741_487_405_999_999, datetime(2025, 3, 9, 2, 30)),
        ("23:59:30.000", -30_000_000, datetime(1969, 12, 31, 23, 59)),
    ]


def test_pattern_instances_are_leftmost_longest_and_non_overlapping(spark):
    results = evaluate(
        spark, tokens.pattern_instances, ["ae0" * repeats for repeats in (4, 5, 19, 20)]
    )
    assert [
        [len(instance) // 3 for instance in instances] for instances in results
    ] == [[], [5], [15], [15, 5]]


def test_templates_mask_tokens_with_digits_in_linear_time(spark):
    long_word = "x" * 2_000_000
    texts = ["  took 17ms  on h2\nat line 3", " ", f"{long_word} 1"]
    assert evaluate(spark, tokens.message_template, texts) == [
        "took <*> on <*>",
        "",
        f"{long_word} <*>",
    ]


def test_long_and_short_layouts_round_trip(spark):
    record = (datetime(2025, 3, 3, 1, 2, 3, 4_999), "pool 1", "WARN", "a.B", "- $1 \\ ")
    df = create_df(
        spark,
        [record],
        "ts timestamp_ntz, thread string, level string, logger string, message string",
    )
    long_line = layout.format_line("long")
    short_line = layout.format_line("short")
    assert collect_tuples(
        df,
        long_line,
        layout.extract_line_fields(long_line),
        layout.extract_line_fields(short_line),
    ) == [
        (
            "01:02:03.004 [pool 1] WARN  a.B - - $1 \\ ",
            ["01:02:03.004", "pool 1", "WARN", "a.B", "- $1 \\ "],
            ["01:02:03.004", "pool 1", "WARN", "", "- $1 \\ "],
        )
    ]


def test_shard_name_parsing_requires_valid_format_and_date(spark):
    def parse_shard_name(name):
        return F.struct(
            shard_names.shard_series(name),
            shard_names.shard_date(name),
            shard_names.shard_number(name),
        )

    invalid_names = ["a.2025-02-29.0.log", "a.2025-3-1.0.log", "2025-03-01.0.log"]
    invalid_names += ["a.2025-03-01.0.log.bak", "a.2025-03-01..log"]
    assert evaluate(
        spark, parse_shard_name, ["h/a.b.2024-02-29.012.log", *invalid_names]
    ) == [
        ("h/a.b", date(2024, 2, 29), 12),
        *[(None, None, None)] * len(invalid_names),
    ]
