"""Data quality checks for report inputs: missing or duplicate shards, malformed lines and level distributions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.clock import is_time_of_day
from loglens.functions.columns import with_pushdown_barrier
from loglens.functions.layout import extract_header_field, is_well_formed
from loglens.functions.shard_names import is_marker_file, shard_number, shard_series
from loglens.functions.tokens import first_token, extract_hit_levels
from loglens.operators.lines import (
    LINE_KEY,
    filter_dated_lines,
    deduplicate_lines,
    deduplicate_records,
)
from loglens.operators.ordering import OrderedGroups
from loglens.operators.skew import with_group_totals
from loglens.settings import LEVEL_RANGES
from loglens.sources.scratch import checkpoint

LEVEL_SHARES = {level: high - low for level, (low, high) in LEVEL_RANGES.items()}


def audit_delivery(lines: DataFrame, shard_files: DataFrame) -> DataFrame:
    """Reconcile each file's delivered bytes with its listed size.

    The ``status`` is unlisted, complete, missing (no lines), short or grown. Marker files are excluded.
    """
    line_stats = lines.groupBy(*LINE_KEY).agg(
        F.count("*").alias("n"), F.max(F.octet_length("line") + 1).alias("n_bytes")
    )
    delivered = line_stats.groupBy("source_file").agg(
        F.count("*").alias("n_lines"),
        F.sum(F.col("n") - 1).alias("n_repeats"),
        F.sum("n_bytes").alias("delivered_bytes"),
    )
    metric_cols = ["n_lines", "n_repeats", "delivered_bytes"]
    status = (
        F.when(F.col("size_bytes").isNull(), "unlisted")
        .when(F.col("delivered_bytes") == F.col("size_bytes"), "complete")
        .when(F.col("n_lines") == 0, "missing")
        .when(F.col("delivered_bytes") < F.col("size_bytes"), "short")
        .otherwise("grown")
    )
    return (
        delivered.join(shard_files, "source_file", "full")
        .filter(~is_marker_file(F.col("source_file")))
        .fillna(0, metric_cols)
        .select("source_file", *metric_cols, "size_bytes", status.alias("status"))
    )


def missing_shard_ranges(files: DataFrame) -> DataFrame:
    """Return the ranges of missing shard numbers per series and day, from 0 up to the highest shard present."""
    source_file = F.col("source_file")
    dated_files = filter_dated_lines(files.select(source_file).distinct())
    shards = dated_files.select(
        shard_series(source_file).alias("series"),
        "log_date",
        shard_number(source_file).alias("shard"),
    ).distinct()
    daily_groups = OrderedGroups.by_number(shards, ["series", "log_date"], "shard")
    gaps = daily_groups.with_previous("previous", F.col("shard")).select(
        "series",
        "log_date",
        F.coalesce(F.col("previous") + 1, F.lit(0)).alias("first_missing"),
        (F.col("shard") - 1).alias("last_missing"),
    )
    return gaps.filter(F.col("first_missing") <= F.col("last_missing"))


def copied_shards(lines: DataFrame) -> DataFrame:
    """Return files with the same lines in the same order as another file, along with the copy to keep.

    Each file gets a 192-bit fingerprint: the XOR of hashes of each line's position and SHA-256 digest. XOR is
    order-independent and supports partial aggregation, so no file is reassembled and no line text is shuffled.
    """
    digests = deduplicate_lines(lines, F.unhex(F.sha2("line", 256)).alias("digest"))
    numbered = OrderedGroups.by_number(
        digests, ["source_file"], "line_no"
    ).with_position()
    hash_cols = {
        f"fingerprint_{i}": F.xxhash64(F.lit(i), "position", "digest") for i in range(3)
    }
    fingerprints = numbered.groupBy("source_file").agg(
        F.count("*").alias("n_lines"),
        *(F.bit_xor(hash_col).alias(name) for name, hash_col in hash_cols.items()),
    )
    groups = with_group_totals(
        checkpoint(fingerprints),
        ["n_lines", *hash_cols],
        "source_file",
        kept_file=(F.min, "source_file"),
        n_copies=(F.sum, F.lit(1)),
    )
    return groups.filter(F.col("n_copies") > 1).select(
        "source_file", "kept_file", "n_copies", "n_lines"
    )


def line_quality_profile(lines: DataFrame) -> DataFrame:
    """Count each file's lines by category: long layout, short layout, other timestamped, blank and no timestamp."""
    line = F.col("line")
    conditions = {
        "n_long": extract_header_field(line, "logger") != "",
        "n_short": is_well_formed(line),
        "n_other_timed": is_time_of_day(first_token(line)),
        "n_blank": F.btrim(line, F.lit(" \t")) == "",
        "n_untimed": F.lit(True),
    }
    first_match = F.coalesce(
        *(
            F.when(condition, index)
            for index, condition in enumerate(conditions.values())
        )
    )
    return (
        lines.withColumn("kind", with_pushdown_barrier(first_match))
        .groupBy("source_file")
        .agg(
            *(
                F.count_if(F.col("kind") == index).alias(name)
                for index, name in enumerate(conditions)
            )
        )
    )


def level_hit_audit(lines: DataFrame) -> DataFrame:
    """Count hits and lines containing a hit, by declared level (NONE for malformed lines) and hit level."""
    line = F.col("line")
    line_counts = lines.groupBy(
        extract_header_field(line, "level").alias("declared"),
        extract_hit_levels(line).alias("levels"),
    ).count()
    hits = line_counts.select("*", F.posexplode("levels").alias("place", "hit_level"))
    is_first_of_level = (
        F.array_position("levels", F.col("hit_level")) == F.col("place") + 1
    )
    declared_level = F.when(F.col("declared") == "", "NONE").otherwise(
        F.col("declared")
    )
    return hits.groupBy(declared_level.alias("declared_level"), "hit_level").agg(
        F.sum("count").alias("n_hits"),
        F.sum(F.when(is_first_of_level, F.col("count"))).alias("n_lines"),
    )


def level_mix_check(
    records: DataFrame, expected_shares: Mapping[str, float] = LEVEL_SHARES
) -> DataFrame:
    """Compute each host's record count, error share and Pearson's ``chi_square`` over the expected levels."""
    valid_records = records.filter(
        F.col("host").isNotNull() & F.col("level").isin(*expected_shares)
    )
    n = F.count("*")
    observed = {
        level: F.count_if(F.col("level") == level)
        for level in (*expected_shares, "ERROR")
    }
    chi_square = sum(
        (observed[level] - n * share) ** 2 / (n * share)
        for level, share in expected_shares.items()
    )
    return (
        deduplicate_records(valid_records, "host", "level")
        .groupBy("host")
        .agg(
            n.alias("n"),
            (observed["ERROR"] / n).alias("error_share"),
            chi_square.alias("chi_square"),
        )
    )
