"""Time-of-day interval metrics that supplement the core reports, and audits of the interval lists.

Functions that take ``interval_lists`` process each ``list_name`` independently and return one row per
row of that table, using a single scan of the lines.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.columns import div
from loglens.operators.intervals import Intervals, interval_ranges, parse_intervals
from loglens.operators.lines import filter_dated_lines, level_hits, parse_logs
from loglens.operators.ordering import OrderedGroups, top_n_per_group
from loglens.operators.reports import extract_interval_error_hits, extract_interval_hits
from loglens.operators.segments import Segments
from loglens.settings import CLOSED_ENDS, LEVELS, ReportSettings
from loglens.settings import DEFAULT_REPORT_SETTINGS as DEFAULTS
from loglens.sources.scratch import checkpoint

# Running totals over time of day use blocks of 2**20 microseconds, about 82,000 per day.
_SECOND_BITS = 20


def pivot_level_counts(lines: DataFrame, interval_lists: DataFrame) -> DataFrame:
    """Return each interval's hit counts, pivoted to one column per level, and its ``error_share``."""
    ranges = interval_ranges(parse_intervals(interval_lists), "neither", "list_name")
    hits = Segments.cut(ranges, ["list_name"]).join(level_hits(parse_logs(lines)))
    level_cols = {f"n_{level.lower()}": level for level in LEVELS}
    counts = hits.groupBy("interval_id").agg(
        *(
            F.count_if(F.col("level") == level).alias(name)
            for name, level in level_cols.items()
        )
    )
    error_share = F.try_divide("n_error", sum(map(F.col, level_cols)))
    return _fill_missing_intervals(interval_lists, counts).withColumn(
        "error_share", error_share
    )


def audit_interval_boundaries(lines: DataFrame, interval_lists: DataFrame) -> DataFrame:
    """Count each interval's lines under every endpoint inclusion mode, showing how many open endpoints exclude."""
    parsed = parse_intervals(interval_lists)
    ranges = (
        interval_ranges(parsed, closed, "list_name", F.lit(closed).alias("closed"))
        for closed in CLOSED_ENDS
    )
    counts = (
        Segments.cut(reduce(DataFrame.union, ranges), ["list_name", "closed"])
        .join(parse_logs(lines))
        .groupBy("interval_id")
        .agg(
            *(
                F.count_if(F.col("closed") == closed).alias(f"n_{closed}")
                for closed in CLOSED_ENDS
            )
        )
    )
    return _fill_missing_intervals(interval_lists, counts)


def audit_interval_overlaps(lines: DataFrame, interval_lists: DataFrame) -> DataFrame:
    """Count the lines inside each interval and those assigned to it, and derive a ``status`` from both.

    Earlier intervals take precedence where intervals overlap. An interval spans consecutive whole segments,
    so its line count is the difference of two running totals over the segments, and each line is joined
    to at most one segment per list.
    """
    parsed = parse_intervals(interval_lists)
    ranges = interval_ranges(parsed, "neither", "list_name")
    segments = Segments.cut(ranges, ["list_name"])
    matched_counts = (
        segments.join(parse_logs(lines))
        .groupBy("list_name", "lo")
        .agg(F.count("*").alias("n"))
    )
    segment_counts = checkpoint(
        segments.table.join(matched_counts, ["list_name", "lo"], "left").fillna(
            {"n": 0}
        )
    )
    running_totals = OrderedGroups.by_number(
        segment_counts, ["list_name"], "lo", _SECOND_BITS
    ).with_total_before("before", F.col("n"))

    inside_counts = (
        ranges.join(
            running_totals.select("list_name", "lo", "before"), ["list_name", "lo"]
        )
        .join(
            running_totals.selectExpr("list_name", "hi", "before + n AS through"),
            ["list_name", "hi"],
        )
        .selectExpr("interval_id", "through - before AS n_inside")
    )
    assigned_counts = segment_counts.groupBy("interval_id").agg(
        F.sum("n").alias("n_assigned")
    )
    status = (
        F.when(F.col("start_us").isNull() | F.col("end_us").isNull(), "malformed")
        .when(F.col("start_us") >= F.col("end_us"), "impossible")
        .when(F.col("n_inside") == 0, "quiet")
        .when(F.col("n_assigned") == 0, "hidden")
        .when(F.col("n_assigned") < F.col("n_inside"), "overlapped")
        .otherwise("clear")
    )
    interval_counts = parsed.join(inside_counts, "interval_id", "left").join(
        assigned_counts, "interval_id", "left"
    )
    return interval_counts.fillna(0, ["n_inside", "n_assigned"]).select(
        "list_name", "interval_id", "n_inside", "n_assigned", status.alias("status")
    )


def equal_load_intervals(lines: DataFrame, n_buckets: int = 96) -> DataFrame:
    """Split the day into at most ``n_buckets`` intervals with similar line counts. Equal times share a bucket."""
    time_counts = checkpoint(
        parse_logs(lines).groupBy("time_us").agg(F.count("time_us").alias("n"))
    ).dropna()
    total = time_counts.agg(F.sum("n")).scalar()
    running_totals = OrderedGroups.by_number(
        time_counts, [], "time_us", _SECOND_BITS
    ).with_total_before("before", F.col("n"))
    return (
        running_totals.withColumn("bucket", div(F.col("before") * n_buckets, total))
        .groupBy("bucket")
        .agg(
            F.min("time_us").alias("first_us"),
            F.max("time_us").alias("last_us"),
            F.sum("n").alias("n"),
        )
    )


def daily_top_error_intervals(
    lines: DataFrame,
    intervals: Intervals,
    limit: int = 10,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Return each day's top intervals by error hit count ``n``, with the number of distinct hosts affected."""
    errors = filter_dated_lines(extract_interval_error_hits(lines, intervals, settings))
    host_counts = errors.groupBy("log_date", "interval_id", "host").agg(
        F.count("*").alias("n")
    )
    counts = host_counts.groupBy("log_date", "interval_id").agg(
        F.sum("n").alias("n"), F.count("host").alias("n_hosts")
    )
    top_intervals = top_n_per_group(
        counts, ["log_date"], [F.desc("n"), "interval_id"], limit
    )
    return top_intervals.select("log_date", "position", "interval_id", "n", "n_hosts")


def pattern_count_cube(
    lines: DataFrame, intervals: Intervals, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Count all hits, and hits whose payload matches the pattern, by every subset of file, level and interval.

    Counts are pre-aggregated at the finest grain, so the cube's eight grouping sets expand groups, not raw hits.
    """
    dimensions = ["source_file", "level", "interval_id"]
    base_counts = (
        extract_interval_hits(lines, intervals, settings)
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("n_hits"),
            F.count_if(F.col("payload").rlike(settings.pattern)).alias("n_matching"),
        )
    )
    return base_counts.cube(*dimensions).agg(
        F.sum("n_hits").alias("n_hits"), F.sum("n_matching").alias("n_matching")
    )


def _fill_missing_intervals(interval_lists: DataFrame, counts: DataFrame) -> DataFrame:
    metric_cols = [column for column in counts.columns if column != "interval_id"]
    return (
        interval_lists.join(counts, "interval_id", "left")
        .select("list_name", "interval_id", *metric_cols)
        .fillna(0)
    )
