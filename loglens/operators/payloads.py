"""Payload statistics for groups too large to list: cardinality, lengths and most frequent values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.intervals import Intervals
from loglens.operators.lines import LINE_KEY, deduplicate_lines
from loglens.operators.ordering import top_n_per_group
from loglens.operators.reports import extract_hits, extract_interval_hits
from loglens.sources.scratch import checkpoint

# A HyperLogLog sketch of 2**14 registers takes about 8 KB and has a standard error below 1%.
SKETCH_BITS = 14

PERCENTILES = (50, 90, 99)


def estimate_distinct_payloads(lines: DataFrame, intervals: Intervals) -> DataFrame:
    """Return the exact hit count ``n`` and the approximate ``distinct_payloads`` per interval and level."""
    estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("payload"), SKETCH_BITS)
    )
    groups = extract_interval_hits(lines, intervals).groupBy("interval_id", "level")
    return groups.agg(F.count("*").alias("n"), estimate.alias("distinct_payloads"))


def payload_length_quantiles(lines: DataFrame) -> DataFrame:
    """Return the hit count ``n``, payload length ``PERCENTILES`` and ``max_len`` per host and level.

    Lengths have low cardinality, so an exact histogram is as small as a sketch would be.
    """
    group_cols = ["host", "level"]
    histogram = (
        _hits_with_payload_length(lines.filter(F.col("host").isNotNull()))
        .groupBy(*group_cols, "payload_len")
        .count()
    )
    length_window = Window.partitionBy(*group_cols).orderBy("payload_len")
    cumulative = histogram.withColumns(
        {
            "through": F.sum("count").over(length_window),
            "n": F.sum("count").over(
                length_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("through") * 100 >= F.col("n") * percent, F.col("payload_len"))
        ).alias(f"p{percent}")

    return cumulative.groupBy(*group_cols, "n").agg(
        *map(percentile, PERCENTILES), F.max("payload_len").alias("max_len")
    )


def find_frequent_payloads(lines: DataFrame, support_divisor: int = 200) -> DataFrame:
    """Find the payloads that make up at least ``1 / support_divisor`` of a level's hits, with exact counts ``n``.

    Most payloads occur once, so grouping by payload would shuffle the whole log. Instead, a first scan counts
    hits per hash bucket. A frequent payload must be in a frequent bucket, and each level has at most
    ``support_divisor`` of those, so they are broadcast and a second scan groups only the payloads in them.
    """
    hits = extract_hits(lines).withColumn(
        "bucket", F.pmod(F.xxhash64("payload"), F.lit(support_divisor * 100))
    )
    is_frequent = F.col("n") * support_divisor >= F.col("level_hits")
    buckets = hits.groupBy("level", "bucket").agg(F.count("*").alias("n"))
    frequent_buckets = buckets.withColumn(
        "level_hits", F.sum("n").over(Window.partitionBy("level"))
    ).filter(is_frequent)
    candidates = hits.join(F.broadcast(frequent_buckets.drop("n")), ["level", "bucket"])
    counts = candidates.groupBy("level", "payload", "level_hits").agg(
        F.count("*").alias("n")
    )
    return counts.filter(is_frequent).select("level", "payload", "n", "level_hits")


def find_longest_payloads(lines: DataFrame, limit: int = 20) -> DataFrame:
    """Return the ``limit`` lines with the longest payloads per level, with their ``position`` and line key.

    Each distinct length accounts for at least one line, so a level's top ``limit`` lengths cover its
    result. These are computed first and broadcast, and only lines with a matching length are sorted.
    """
    longest_first = F.desc("payload_len")
    lengths = _hits_with_payload_length(lines).select("level", "payload_len").distinct()
    top_lengths = checkpoint(
        top_n_per_group(lengths, ["level"], [longest_first], limit)
    )
    min_length = top_lengths.agg(F.min("payload_len")).scalar()
    long_hits = _hits_with_payload_length(
        lines.filter(F.octet_length("line") >= min_length)
    )
    candidates = long_hits.join(
        F.broadcast(top_lengths), ["level", "payload_len"], "left_semi"
    )
    top_lines = top_n_per_group(
        deduplicate_lines(candidates, "level", "payload_len", "payload"),
        ["level"],
        [longest_first, *LINE_KEY],
        limit,
    )
    return top_lines.select("level", "position", *LINE_KEY, "payload_len", "payload")


def _hits_with_payload_length(lines: DataFrame) -> DataFrame:
    return extract_hits(lines).withColumn(
        "payload_len", F.length("payload").cast("long")
    )
