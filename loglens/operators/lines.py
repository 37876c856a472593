"""Parse raw lines into tokens, level hits and pattern instances, and format records as lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.columns import div, with_pushdown_barrier
from loglens.functions.layout import format_line
from loglens.functions.shard_names import shard_date
from loglens.functions.tokens import (
    extract_hit_levels,
    parse_line_time,
    may_have_hit,
    pattern_instances,
    extract_payload,
    tokenize,
)
from loglens.settings import DESIGNATED_PATTERN, LEVEL_PATTERN

LINE_KEY = ("source_file", "line_no")
# A range of a file's line numbers is duplicate-heavy if it has several times as many rows as line numbers.
STRETCH_LINES = 4096
CROWDED_ROWS = 4 * STRETCH_LINES
MAX_CROWDED_STRETCHES = 20_000


def parse_logs(lines: DataFrame, delimiter: str = " ") -> DataFrame:
    """Parse ``line`` into ``tokens``, ``time_us`` and ``payload`` columns. Malformed lines never raise an error."""
    line = F.col("line")
    return lines.withColumns(
        {
            "tokens": tokenize(line, delimiter),
            "time_us": parse_line_time(line, delimiter),
            "payload": extract_payload(line, delimiter),
        }
    )


def level_hits(
    lines: DataFrame, level_pattern: str = LEVEL_PATTERN, delimiter: str = " "
) -> DataFrame:
    """Return one row per hit (a token that contains a log level), with its ``level``.

    The reports count hits rather than lines: an INFO line that mentions ERROR counts under both levels.
    """
    line = F.col("line")
    candidates = lines.filter(may_have_hit(line, level_pattern))
    return candidates.withColumn(
        "level", F.explode(extract_hit_levels(line, level_pattern, delimiter))
    )


def match_pattern(
    df: DataFrame, pattern: str = DESIGNATED_PATTERN, column: str = "payload"
) -> DataFrame:
    """Keep the rows whose ``column`` matches ``pattern``, and add the matches in order as ``instances``."""
    with_instances = df.withColumn(
        "instances", with_pushdown_barrier(pattern_instances(F.col(column), pattern))
    )
    return with_instances.filter(F.size("instances") > 0)


def format_log_lines(
    records: DataFrame, layout: str = "long", column: str = "line"
) -> DataFrame:
    """Add a column with each record formatted as a log line in the long or short layout."""
    return records.withColumn(column, format_line(layout))


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Keep the rows whose file name contains a date, and add that date as ``log_date``."""
    with_date = lines.withColumn(
        "log_date", with_pushdown_barrier(shard_date(F.col("source_file")))
    )
    return with_date.filter(F.col("log_date").isNotNull())


def split_duplicate_heavy_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those in duplicate-heavy line ranges and the rest, without shuffling the rows.

    Only the ``MAX_CROWDED_STRETCHES`` ranges with the most rows are split off, which bounds the broadcast size.
    """
    range_keys = ["source_file", "_stretch"]
    bucketed = lines.withColumn("_stretch", div(F.col("line_no"), STRETCH_LINES))
    heavy_ranges = (
        bucketed.groupBy(*range_keys).count().filter(F.col("count") > CROWDED_ROWS)
    )
    top_ranges = F.broadcast(
        heavy_ranges.orderBy(F.desc("count"), *range_keys).limit(MAX_CROWDED_STRETCHES)
    )
    duplicate_heavy, remaining = (
        bucketed.join(top_ranges, range_keys, how).select(lines.columns)
        for how in ("semi", "anti")
    )
    return duplicate_heavy, remaining


def deduplicate_lines(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the line key and ``columns``, and drop duplicates. Only the selected columns are shuffled."""
    return lines.select(*LINE_KEY, *columns).distinct()


def deduplicate_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``record_id`` and ``columns``, and drop duplicates. Only the selected columns are shuffled."""
    return records.select("record_id", *columns).distinct()
