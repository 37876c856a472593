"""Core reports over raw lines: levels per interval, error rankings, level counts and payload lengths.

Each takes a DataFrame with a ``line`` column. Rows are not deduplicated, and groups without hits are omitted.
The pattern reports compute the same metrics, restricted to lines whose payload matches the pattern.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.columns import div
from loglens.functions.tokens import extract_hit_levels, may_have_hit
from loglens.operators.intervals import Intervals, assign_interval, may_be_in_intervals
from loglens.operators.lines import level_hits, match_pattern, parse_logs
from loglens.operators.ordering import OrderedGroups, with_position
from loglens.operators.skew import join_lookup
from loglens.settings import DEFAULT_REPORT_SETTINGS as DEFAULTS
from loglens.settings import ReportSettings
from loglens.sources.scratch import checkpoint

INTERVAL_COLUMNS = ("interval_id", "interval_label")
PAGE_SIZE = 1000


def extract_hits(lines: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Return one parsed row per hit, including hits on lines without a valid time."""
    return level_hits(
        parse_logs(lines, settings.delimiter),
        settings.level_pattern,
        settings.delimiter,
    )


def extract_interval_hits(
    lines: DataFrame, intervals: Intervals, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return one parsed row per hit inside an interval. The interval reports aggregate these rows."""
    if not settings.strict:
        lines = lines.filter(may_be_in_intervals(F.col("line"), intervals))
    interval_lines = assign_interval(
        _parse_lines_with_time_check(lines, settings), intervals, settings.closed
    )
    return level_hits(interval_lines, settings.level_pattern, settings.delimiter)


def extract_interval_error_hits(
    lines: DataFrame, intervals: Intervals, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Run ``extract_interval_hits`` with the error pattern as the level pattern.

    This differs from filtering all hits by level: the token WARNERROR is a WARN under the level pattern
    but an ERROR under the error pattern.
    """
    return extract_interval_hits(
        lines, intervals, replace(settings, level_pattern=settings.error_pattern)
    )


def interval_level_distribution(
    lines: DataFrame, intervals: Intervals, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return the hit count ``n`` and sorted ``payloads`` per interval and level."""
    hits = extract_interval_hits(lines, intervals, settings).withColumn(
        "payloads", F.array("payload")
    )
    return _aggregate_hits(hits, [*INTERVAL_COLUMNS, "level"], "payloads", settings)


def interval_payload_pages(
    lines: DataFrame,
    intervals: Intervals,
    settings: ReportSettings = DEFAULTS,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return ``interval_level_distribution`` with paginated payload lists, one row per 0-based ``page``.

    Every payload is included and no row holds more than ``page_size``, however many hits an interval has.
    """
    payload_counts = (
        extract_interval_hits(lines, intervals, settings)
        .groupBy(*INTERVAL_COLUMNS, "level", "payload")
        .count()
    )
    groups = OrderedGroups.by_sorting(
        payload_counts, ["interval_id", "level"], ["payload"]
    )
    start = F.col("before")
    end = F.col("before") + F.col("count")
    page = F.col("page")
    count_on_page = F.least(end, (page + 1) * page_size) - F.greatest(
        start, page * page_size
    )
    paged_counts = (
        groups.with_total_before("before", F.col("count"))
        .withColumn(
            "page",
            F.explode(F.sequence(div(start, page_size), div(end - 1, page_size))),
        )
        .withColumns({"payloads": F.array("payload"), "n": count_on_page})
    )
    return _merge_counted_lists(
        paged_counts, [*INTERVAL_COLUMNS, "level", "page"], "payloads"
    )


def interval_error_counts(
    lines: DataFrame, intervals: Intervals, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return the error hit count ``n`` and sorted ``payloads`` per interval."""
    hits = extract_interval_error_hits(lines, intervals, settings).withColumn(
        "payloads", F.array("payload")
    )
    return _aggregate_hits(hits, INTERVAL_COLUMNS, "payloads", settings)


def level_counts(lines: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Return the hit count ``n`` per level."""
    return extract_hits(lines, settings).groupBy("level").agg(F.count("*").alias("n"))


def max_payload_length(
    lines: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return ``max_len``, the maximum payload length in code points, per level."""
    return extract_hits(lines, settings).groupBy("level").agg(max_payload_length_agg())


def level_summary(lines: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Compute ``level_counts`` and ``max_payload_length`` in one pass over a batch or stream."""
    return (
        extract_hits(lines, settings)
        .groupBy("level")
        .agg(F.count("*").alias("n"), max_payload_length_agg())
    )


def max_payload_length_agg() -> Column:
    """Return the aggregate expression ``max_len``: the maximum ``payload`` length in code points."""
    return F.max(F.length("payload")).cast("long").alias("max_len")


def pattern_distribution(
    lines: DataFrame, intervals: Intervals, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return the hit count ``n`` and sorted ``instances`` per interval and level, for payloads matching the pattern."""
    if settings.strict:
        hits = match_pattern(
            extract_interval_hits(lines, intervals, settings), settings.pattern
        )
    else:
        # Few lines match the pattern, so filter before parsing times, assigning intervals and extracting hits.
        matching = match_pattern(
            parse_logs(lines, settings.delimiter), settings.pattern
        )
        hits = extract_interval_hits(matching, intervals, settings)
    return _aggregate_hits(hits, [*INTERVAL_COLUMNS, "level"], "instances", settings)


def pattern_error_counts(
    lines: DataFrame, intervals: Intervals, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return the error hit count ``n`` and sorted ``instances`` per interval, for payloads matching the pattern."""
    hits = match_pattern(
        extract_interval_error_hits(lines, intervals, settings), settings.pattern
    )
    return _aggregate_hits(hits, INTERVAL_COLUMNS, "instances", settings)


def pattern_error_ranking(
    lines: DataFrame, intervals: Intervals, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return ``pattern_error_counts`` with each interval's ``position`` by descending error count."""
    return rank_error_intervals(pattern_error_counts(lines, intervals, settings))


def longest_pattern_match(
    lines: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return each level's maximum ``match_len`` and the maximum ``payload_len`` among matches of that length."""
    matching = match_pattern(parse_logs(lines, settings.delimiter), settings.pattern)
    by_match_length = level_hits(
        matching, settings.level_pattern, settings.delimiter
    ).groupBy(
        "level",
        F.array_max(F.transform("instances", F.length)).cast("long").alias("match_len"),
    )
    by_level = by_match_length.agg(max_payload_length_agg()).groupBy("level")
    return by_level.agg(
        F.max("match_len").alias("match_len"),
        F.max_by("max_len", "match_len").alias("payload_len"),
    )


def ranking_order(counts: DataFrame) -> list[Column | str]:
    """Return sort keys for descending error count, breaking ties by interval id, or by label if there is no id."""
    return [
        F.desc("n"),
        "interval_id" if "interval_id" in counts.columns else "interval_label",
    ]


def rank_error_intervals(counts: DataFrame) -> DataFrame:
    """Rank error counts by ``ranking_order``, with ``position`` and ``n`` as the leading columns.

    Only one narrow row per configured interval is sorted. Positions are joined back to avoid shuffling list columns.
    """
    position = (
        F.row_number()
        .over(Window.orderBy(*ranking_order(counts)))
        .cast("long")
        .alias("position")
    )
    other_cols = [column for column in counts.columns if column != "n"]
    if set(other_cols) <= set(INTERVAL_COLUMNS):
        return counts.select(position, "n", *other_cols)
    indexed = checkpoint(counts.withColumn("row", F.monotonically_increasing_id()))
    ranked = join_lookup(
        indexed,
        indexed.select("row", position),
        "row",
        lookup_bytes=64 * indexed.count(),
    )
    return ranked.select("position", "n", *other_cols)


def add_sort_position(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prepend a ``position`` column with the global row number in ascending order of ``keys``."""
    return with_position(report, keys).select("position", *report.columns)


def build_report_summary(
    lines: DataFrame,
    intervals: Intervals,
    error_intervals: Intervals,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Compute the aggregates for all four reports in a single scan.

    Returns one row per interval and level, with ``n`` and ``max_len``. A null interval represents lines
    outside all intervals, and a null level represents error pattern hits, grouped by ``error_intervals``.
    """
    line = F.col("line")
    error_hit_count = F.size(
        extract_hit_levels(line, settings.error_pattern, settings.delimiter)
    )
    n_errors = F.when(
        may_have_hit(line, settings.error_pattern), error_hit_count
    ).otherwise(0)
    levels = F.concat(
        extract_hit_levels(line, settings.level_pattern, settings.delimiter),
        F.array_repeat(F.lit(None).cast("string"), n_errors),
    )
    assigned = assign_interval(
        _parse_lines_with_time_check(lines, settings),
        intervals,
        settings.closed,
        keep_unmatched=True,
    )
    hits = assigned.withColumn("level", F.explode(levels))
    if error_intervals is not intervals:
        with_level_interval = hits.withColumn(
            "of_level", F.struct(*INTERVAL_COLUMNS)
        ).drop(*INTERVAL_COLUMNS)
        hits = assign_interval(
            with_level_interval, error_intervals, settings.closed, keep_unmatched=True
        ).withColumns(
            {
                name: F.nvl2("level", f"of_level.{name}", name)
                for name in INTERVAL_COLUMNS
            }
        )
    return hits.groupBy(*INTERVAL_COLUMNS, "level").agg(
        F.count("*").alias("n"), max_payload_length_agg()
    )


def build_configured_summary(
    lines: DataFrame, requests: Sequence[tuple[Intervals | None, ReportSettings]]
) -> DataFrame:
    """Aggregate hits for several requests in a single scan, each with its own settings and optional intervals.

    Returns one row per ``request`` index, interval and level, with ``n``, ``max_len`` and, if enabled, ``payloads``.
    """
    df = lines.select("line")
    for request_index, (intervals, settings) in enumerate(requests):
        levels = extract_hit_levels(
            F.col("line"), settings.level_pattern, settings.delimiter
        )
        if intervals is None:
            assigned = parse_logs(df, settings.delimiter).withColumns(
                dict.fromkeys(INTERVAL_COLUMNS, F.lit(None))
            )
        else:
            assigned = assign_interval(
                _parse_lines_with_time_check(df, settings),
                intervals,
                settings.closed,
                keep_unmatched=True,
            )
            levels = F.when(F.col("interval_id").isNotNull(), levels)
        payloads = (
            F.array("payload") if settings.lists else F.array().cast("array<string>")
        )
        request_result = F.struct(
            *INTERVAL_COLUMNS,
            levels.alias("levels"),
            payloads.alias("payloads"),
            "payload",
        )
        df = assigned.select(
            *df.columns, request_result.alias(f"request_{request_index}")
        )

    per_request = df.select(
        F.posexplode(F.array(*df.columns[1:])).alias("request", "found")
    )
    hits = per_request.select("request", "found.*").withColumn(
        "level", F.explode("levels")
    )
    keys = ["request", *INTERVAL_COLUMNS, "level"]
    payload_counts = hits.groupBy(*keys, "payloads").agg(
        F.count("*").alias("n"), max_payload_length_agg()
    )
    return _merge_counted_lists(
        payload_counts, keys, "payloads", F.max("max_len").alias("max_len")
    )


def _parse_lines_with_time_check(
    lines: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Parse lines. In strict mode, evaluating ``time_us`` raises an error for a line with a hit but no valid time."""
    parsed = parse_logs(lines, settings.delimiter)
    if not settings.strict:
        return parsed
    has_hit = (
        F.size(
            extract_hit_levels(
                F.col("line"), settings.level_pattern, settings.delimiter
            )
        )
        > 0
    )
    invalid_time_error = F.raise_error(
        F.concat(F.lit("log line without a valid time: "), "line")
    )
    return parsed.withColumn(
        "time_us", F.coalesce("time_us", F.when(has_hit, invalid_time_error))
    )


def _aggregate_hits(
    hits: DataFrame, keys: Sequence[str], array_col: str, settings: ReportSettings
) -> DataFrame:
    """Count the hits per group and, if ``settings.lists`` is set, merge ``array_col`` into one sorted list.

    Identical arrays are pre-aggregated into counts, so a repeated message is not shuffled once per occurrence.
    """
    if not settings.lists:
        return hits.groupBy(*keys).agg(F.count("*").alias("n"))
    return _merge_counted_lists(
        hits.groupBy(*keys, array_col).agg(F.count("*").alias("n")), keys, array_col
    )


def _merge_counted_lists(
    counts: DataFrame, keys: Sequence[str], array_col: str, *extra_aggs: Column
) -> DataFrame:
    """Sum ``n``, compute ``extra_aggs`` and merge ``array_col`` into one sorted list per group.

    Each row's array is repeated ``n`` times in the merged list.
    """
    entries = F.collect_list(
        F.when(F.size(array_col) > 0, F.struct(array_col, "n"))
    ).alias(array_col)
    groups = counts.groupBy(*keys).agg(F.sum("n").alias("n"), entries, *extra_aggs)
    expanded = F.transform(
        array_col,
        lambda entry: F.flatten(
            F.array_repeat(entry[array_col], entry["n"].cast("int"))
        ),
    )
    return groups.withColumn(array_col, F.sort_array(F.flatten(expanded)))
