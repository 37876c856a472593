"""Logger analysis: log volume, co-occurring failures and fault sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.clock import MINUTE, to_epoch_us, time_bucket_index
from loglens.functions.columns import is_error
from loglens.operators.graphs import page_rank
from loglens.operators.itemsets import find_frequent_itemsets
from loglens.operators.lines import deduplicate_records
from loglens.operators.ordering import OrderedGroups
from loglens.operators.timeline import placed_records
from loglens.sources.scratch import checkpoint, materialize_scratch_table


def aggregate_logger_hierarchy(records: DataFrame) -> DataFrame:
    """Roll up records, errors and message bytes to each ``node`` of the dotted logger hierarchy; the root is ''."""
    record_stats = deduplicate_records(
        records,
        F.coalesce("logger", F.lit("")).alias("logger"),
        is_error().alias("is_error"),
        F.coalesce(F.octet_length("message"), F.lit(0)).alias("n_bytes"),
    )
    logger_totals = record_stats.groupBy("logger").agg(
        F.count("*").alias("n_records"),
        F.count_if("is_error").alias("n_errors"),
        F.sum("n_bytes").alias("message_bytes"),
    )
    n_segments = F.when(F.col("logger") == "", 0).otherwise(
        F.size(F.split("logger", r"\."))
    )
    return (
        logger_totals.withColumn("depth", F.explode(F.sequence(F.lit(0), n_segments)))
        .groupBy(
            F.col("depth").cast("long").alias("depth"),
            F.expr("substring_index(logger, '.', depth) AS node"),
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_records", "n_errors", "message_bytes")
            )
        )
    )


def rank_fault_sources(records: DataFrame, max_gap_us: int = MINUTE) -> DataFrame:
    """Score each logger with errors as a likely fault source; the scores sum to one.

    Each error adds an edge from its logger to the logger of the previous error on the same host, if the
    loggers differ and the gap is at most ``max_gap_us``. The score is the logger's PageRank in this graph.
    """
    errors = placed_records(records).filter(is_error() & F.col("logger").isNotNull())
    unique_errors = deduplicate_records(
        errors, "host", "logger", to_epoch_us(F.col("ts")).alias("time")
    )
    errors_by_host = OrderedGroups.by_sorting(
        unique_errors, ["host"], ["time", "record_id"]
    )
    has_edge = (F.col("time") - F.col("previous.time") <= max_gap_us) & (
        F.col("previous.logger") != F.col("logger")
    )
    edges = checkpoint(
        errors_by_host.with_previous("previous", F.struct("time", "logger"))
        .groupBy(
            F.col("logger").alias("source"),
            F.when(has_edge, F.col("previous.logger")).alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )
    loggers = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("n_errors")
    )
    scores = page_rank(loggers, edges.filter(F.col("target").isNotNull()))
    return loggers.join(scores, "node").withColumnRenamed("node", "logger")


def find_cofailing_loggers(
    records: DataFrame,
    min_baskets: int = 3,
    support_divisor: int = 200,
    max_size: int = 4,
) -> DataFrame:
    """Find sets of ``loggers`` that frequently log warnings or errors on the same host in the same clock minute.

    Each host and minute forms one basket. A set must occur in at least ``min_baskets`` baskets and have a
    support of at least ``1 / support_divisor``.
    """
    problem_records = placed_records(records).filter(
        F.col("level").isin("WARN", "ERROR") & F.col("logger").isNotNull()
    )
    basket_cols = ["host", "minute"]
    bucketed = problem_records.withColumn(
        "minute", time_bucket_index(F.col("ts"), MINUTE)
    )
    items = materialize_scratch_table(
        bucketed.select(*basket_cols, "logger").distinct(), "problem-loggers"
    )
    n_baskets = items.select(*basket_cols).distinct().count()
    min_support_count = max(
        min_baskets, (n_baskets + support_divisor - 1) // support_divisor
    )
    return find_frequent_itemsets(
        items, basket_cols, "logger", min_support_count, max_size
    ).select(
        F.col("items").alias("loggers"),
        "n_baskets",
        F.try_divide("n_baskets", F.lit(n_baskets)).alias("support"),
    )
