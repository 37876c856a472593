"""Assign each time of day to the first interval that contains it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.clock import parse_time_setting, format_time_label, time_of_day
from loglens.functions.columns import with_pushdown_barrier
from loglens.operators.segments import Segments
from loglens.settings import CLOSED_ENDS, require_one_of

Intervals = DataFrame | Sequence[Sequence[str]]

MAX_INLINE_INTERVALS = 16


def assign_interval(
    df: DataFrame,
    intervals: Intervals,
    closed: str = "neither",
    keep_unmatched: bool = False,
) -> DataFrame:
    """Add the ``interval_id`` and ``interval_label`` of the first interval that contains ``time_us``.

    Args:
        df: a batch or streaming DataFrame with a ``time_us`` column.
        intervals: an ordered list of ``(start, end)`` strings, or a DataFrame of ``interval_id``,
            ``start_time`` and ``end_time``, matched in id order. An invalid time raises an error in a list
            and never matches in a DataFrame. Intervals do not wrap past midnight.
        closed: which interval bounds are inclusive.
        keep_unmatched: keep rows that match no interval, with null interval columns, instead of dropping them.
    """
    require_one_of("closed", closed, CLOSED_ENDS)
    if not isinstance(intervals, DataFrame):
        bounds = [
            (parse_time_setting(start), parse_time_setting(end))
            for start, end in intervals
        ]
        if 0 < len(bounds) <= MAX_INLINE_INTERVALS:
            return _assign_inline(df, bounds, closed, keep_unmatched)
        intervals = df.sparkSession.createDataFrame(
            [
                (interval_id, start, end)
                for interval_id, (start, end) in enumerate(intervals)
            ],
            "interval_id long, start_time string, end_time string",
        )
    label = _format_interval_label(F.col("start_us"), F.col("end_us")).alias(
        "interval_label"
    )
    ranges = interval_ranges(parse_intervals(intervals), closed, label)
    return (
        Segments.cut(ranges)
        .join(df, "left" if keep_unmatched else "inner")
        .drop("lo", "hi")
    )


def may_be_in_intervals(line: Column, intervals: Intervals) -> Column:
    """Return a cheap prefilter with no false negatives; always true if ``intervals`` is a DataFrame or empty.

    Time strings sort chronologically, so lines outside the list's overall minute range need not be parsed.
    """
    if isinstance(intervals, DataFrame) or not intervals:
        return F.lit(True)
    starts, ends = zip(*intervals, strict=True)
    prefix_len = len("HH:mm")
    return F.substring(line, 1, prefix_len).between(
        min(starts)[:prefix_len], max(ends)[:prefix_len]
    )


def parse_intervals(intervals: DataFrame) -> DataFrame:
    """Add ``start_us`` and ``end_us``, null where a bound is missing or invalid."""
    parsed = intervals.withColumn(
        "start_us", with_pushdown_barrier(time_of_day(F.col("start_time")))
    )
    return parsed.withColumn(
        "end_us", with_pushdown_barrier(time_of_day(F.col("end_time")))
    )


def interval_ranges(
    parsed: DataFrame, closed: str, *columns: Column | str
) -> DataFrame:
    """Return the id, ``columns`` and half-open range ``[lo, hi)`` of each valid, non-empty parsed interval."""
    left_closed, right_closed = CLOSED_ENDS[closed]
    ranges = parsed.withColumns(
        {
            "lo": F.col("start_us") + int(not left_closed),
            "hi": F.col("end_us") + int(right_closed),
        }
    )
    return ranges.filter("start_us < end_us AND lo < hi").select(
        "interval_id", *columns, "lo", "hi"
    )


def _assign_inline(
    df: DataFrame, bounds: list[tuple[int, int]], closed: str, keep_unmatched: bool
) -> DataFrame:
    """Assign intervals from a short list by inlining the bounds as literals, which avoids a join."""
    left_closed, right_closed = CLOSED_ENDS[closed]
    time = F.col("time_us")
    matching_ids = [
        F.when(
            time.between(start + (not left_closed), end - (not right_closed))
            & F.lit(start < end),
            interval_id,
        )
        for interval_id, (start, end) in enumerate(bounds)
    ]
    labels = F.array(
        *(_format_interval_label(F.lit(start), F.lit(end)) for start, end in bounds)
    )
    assigned = (
        df.withColumn("time_us", with_pushdown_barrier(time))
        .withColumn("interval_id", F.coalesce(*matching_ids).cast("long"))
        .withColumn("interval_label", F.get(labels, F.col("interval_id").cast("int")))
    )
    return (
        assigned
        if keep_unmatched
        else assigned.filter(F.col("interval_id").isNotNull())
    )


def _format_interval_label(start_us: Column, end_us: Column) -> Column:
    return F.concat(
        format_time_label(start_us), F.lit(" - "), format_time_label(end_us)
    )
