"""Unsupervised anomaly detection over time windows of each host's log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.clock import MINUTE, time_bucket_index, time_bucket_start
from loglens.functions.tokens import message_template
from loglens.operators.lines import deduplicate_records
from loglens.operators.ordering import OrderedGroups
from loglens.operators.skew import join_lookup
from loglens.operators.timeline import placed_records
from loglens.sources.scratch import checkpoint, materialize_scratch_table

_FIELDS = ("level", "logger", "message")

# Weight of the fleet-wide prior. A host's own distribution dominates once it has more records than this.
_FLEET_WEIGHT = 200
# Random noise often contributes a few nats, so reporting a finding requires odds of about 150 to 1.
_MIN_EVIDENCE = 5.0


def score_windows(records: DataFrame, width_us: int = 10 * MINUTE) -> DataFrame:
    """Score each non-empty window of a host by how much it deviates from the host's other windows.

    Each record has six features: its level, logger and message template, plus the bigram each forms with
    the previous record's value. Every feature value that is more frequent in a window than expected adds
    its log-likelihood ratio to ``score``, minus the surprisal of a single occurrence. A rare message thus
    contributes only when it repeats, and a normal window scores a few nats at most, regardless of size.
    ``aspect`` and ``finding`` hold the top contributing feature and value, or null if none is significant.
    """
    counts = materialize_scratch_table(
        _count_symbols(records, width_us), "window-symbols"
    )
    window_keys = ["host", "slot"]
    window_sizes = (
        counts.filter(F.col("aspect") == "level")
        .groupBy(*window_keys)
        .agg(F.sum("n").alias("n_records"))
    )
    window_sizes = window_sizes.withColumn(
        "host_records", F.sum("n_records").over(Window.partitionBy("host"))
    )

    keyed_counts = counts.withColumn("key", F.xxhash64("aspect", "symbol"))
    total = counts.filter(F.col("aspect") == "level").agg(F.sum("n")).scalar()
    fleet_shares = (
        keyed_counts.groupBy("key")
        .agg(F.sum("n").alias("n"))
        .select("key", (F.col("n") / total).alias("fleet_share"))
    )
    host_counts = keyed_counts.withColumn(
        "host_n", F.sum("n").over(Window.partitionBy("host", "key"))
    )
    repeated_symbols = join_lookup(
        host_counts.filter(F.col("n") > 1), checkpoint(fleet_shares), "key"
    )

    n = F.col("n")
    prior = F.col("fleet_share") * _FLEET_WEIGHT
    baseline_rate = (F.col("host_n") - n + prior) / (
        F.col("host_records") - F.col("n_records") + _FLEET_WEIGHT
    )
    expected = F.col("n_records") * baseline_rate
    evidence = F.when(
        n > expected, n * F.log(n / expected) - (n - expected) + F.log(baseline_rate)
    )
    is_significant = F.col("evidence") > _MIN_EVIDENCE
    return (
        window_sizes.join(repeated_symbols, window_keys, "left")
        .withColumn("evidence", evidence)
        .groupBy(*window_keys, "n_records")
        .agg(
            F.sum(F.greatest("evidence", F.lit(0.0))).alias("score"),
            F.max(
                F.when(is_significant, F.struct("evidence", "aspect", "symbol"))
            ).alias("top"),
        )
        .select(
            "host",
            time_bucket_start(F.col("slot"), width_us).alias("window_start"),
            "n_records",
            F.round("score", 9).alias("score"),
            "top.aspect",
            F.col("top.symbol").alias("finding"),
        )
    )


def _count_symbols(records: DataFrame, width_us: int) -> DataFrame:
    """Count occurrences of each value (``symbol``) of each feature (``aspect``) per window (host, slot)."""
    templated = (
        placed_records(records)
        .withColumn("message", message_template(F.col("message")))
        .fillna("", _FIELDS)
    )
    host_groups = OrderedGroups.by_sorting(
        deduplicate_records(templated, "host", "ts", *_FIELDS),
        ["host"],
        ["ts", "record_id"],
    )
    features = {name: F.col(name) for name in _FIELDS}
    features |= {
        f"{name} order": F.concat_ws(" -> ", f"previous.{name}", name)
        for name in _FIELDS
    }
    symbols = F.array(
        *(
            F.struct(F.lit(name).alias("aspect"), value.alias("symbol"))
            for name, value in features.items()
        )
    )
    return (
        host_groups.with_previous("previous", F.struct(*_FIELDS))
        .withColumn("slot", time_bucket_index(F.col("ts"), width_us))
        .select("host", "slot", F.inline(symbols))
        .groupBy("host", "slot", "aspect", "symbol")
        .agg(F.count("*").alias("n"))
    )
