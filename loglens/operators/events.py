"""Operators on adjacent log lines: multi-line events, stack traces and error context."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.clock import is_time_of_day
from loglens.functions.columns import with_pushdown_barrier
from loglens.functions.layout import extract_exception_class
from loglens.functions.tokens import first_token, parse_line_time
from loglens.operators.lines import LINE_KEY, deduplicate_lines
from loglens.operators.ordering import OrderedGroups
from loglens.sources.scratch import checkpoint

_EVENT_KEY = ("source_file", "event_start")


def multiline_events(lines: DataFrame) -> DataFrame:
    """Return one row per timestamped line, concatenated with its continuation lines as ``event_text``.

    Continuation lines are those without a timestamp. Any before a file's first timestamped line form a
    separate event with a null time. Most events are a single line, so only continuation lines are grouped.
    """
    parsed = lines.withColumn(
        "time_us", with_pushdown_barrier(parse_line_time(F.col("line")))
    )
    start_lines = (
        parsed.filter(F.col("time_us").isNotNull())
        .select(*LINE_KEY, "time_us", "line")
        .dropDuplicates(LINE_KEY)
    )
    continuations = (
        with_event_start(
            deduplicate_lines(parsed.filter(F.col("time_us").isNull()), "line"), lines
        )
        .groupBy(*_EVENT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("tail"))
        .withColumnRenamed("event_start", "line_no")
    )
    return start_lines.join(continuations, list(LINE_KEY), "full").select(
        "source_file",
        F.coalesce("line_no", F.col("tail")[0]["line_no"]).alias("first_line_no"),
        (
            F.col("line").isNotNull().cast("long")
            + F.coalesce(F.array_size("tail"), F.lit(0))
        ).alias("n_lines"),
        "time_us",
        F.concat_ws("\n", "line", "tail.line").alias("event_text"),
    )


def exception_root_causes(lines: DataFrame) -> DataFrame:
    """Count events and distinct files by each event's first exception (``thrown``) and last (``root_cause``)."""
    continuations = lines.filter(~is_time_of_day(first_token(F.col("line"))))
    parsed = continuations.withColumn(
        "exception", with_pushdown_barrier(extract_exception_class(F.col("line")))
    )
    traces = (
        with_event_start(
            deduplicate_lines(parsed.filter(F.col("exception") != ""), "exception"),
            lines,
        )
        .groupBy(*_EVENT_KEY)
        .agg(
            F.min_by("exception", "line_no").alias("thrown"),
            F.max_by("exception", "line_no").alias("root_cause"),
        )
    )
    return traces.groupBy("thrown", "root_cause").agg(
        F.count("*").alias("n_events"), F.count_distinct("source_file").alias("n_files")
    )


def extract_error_context(
    lines: DataFrame, radius: int = 3, keyword: str = "ERROR"
) -> DataFrame:
    """Return the lines that contain ``keyword`` and those within ``radius`` lines of a match, deduplicated.

    ``block_start`` is the first line number of the contiguous block of returned lines that a line belongs to.
    """
    is_error = F.col("line").contains(keyword)
    context_keys = (
        lines.filter(is_error)
        .withColumn("offset", F.explode(F.sequence(F.lit(-radius), F.lit(radius))))
        .select("source_file", F.try_add("line_no", "offset").alias("line_no"))
        .distinct()
    )
    context = (
        lines.select(*LINE_KEY, "line")
        .dropDuplicates(LINE_KEY)
        .join(context_keys, list(LINE_KEY), "left_semi")
    )
    file_groups = OrderedGroups.by_number(
        checkpoint(context).withColumn("is_error", is_error), ["source_file"], "line_no"
    )
    return file_groups.with_run_start("block_start")


def with_event_start(continuations: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``event_start``, the number of the preceding timestamped line, to continuation rows of ``lines``.

    Timestamped lines are tracked in a bitmap of 64-bit words, one bit per line. The words are aggregated
    before the shuffle, are unaffected by duplicates, and are the only data that needs sorting.
    """
    flagged = lines.withColumn("is_timed", is_time_of_day(first_token(F.col("line"))))
    bitmaps = flagged.groupBy("source_file", F.expr("line_no >> 6 AS word")).agg(
        F.expr("bit_or(if(is_timed, 1L << (line_no & 63), 0)) AS timed_bits"),
        F.expr("max(if(is_timed, line_no, NULL)) AS last_timed"),
    )
    file_groups = OrderedGroups.by_number(checkpoint(bitmaps), ["source_file"], "word")
    return (
        continuations.withColumn("word", F.expr("line_no >> 6"))
        .join(
            file_groups.with_previous("earlier", F.col("last_timed")),
            ["source_file", "word"],
        )
        .withColumn("below", F.expr("timed_bits & ~(-1L << (line_no & 63))"))
        .select(
            *continuations.columns,
            F.expr(
                "if(below = 0, earlier, (word << 6) + length(bin(below)) - 1) AS event_start"
            )
        )
    )
