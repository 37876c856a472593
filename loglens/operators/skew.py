"""Data skew mitigation: keep tasks balanced when one key or input split holds a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 128 * 2**20
# A key with more rows than this is hot, and is split into salt buckets of about this size.
HOT_KEY_ROWS = 5_000_000
GROUP_SALTS = 1024
# Key frequencies in a stream are not known in advance, so every key gets this many salts.
STREAM_SALTS = 16

_SALT = "_salt"

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without shuffling a whole group to one task.

    Groups are salted on ``salt_by``, a column that varies within a group, and only one partial aggregate
    per salt is merged. Each aggregate is given as ``name=(agg_func, column)``, where the function must be
    able to merge its own partial results, as ``min``, ``max`` and ``sum`` can. Keys must not be null.
    """
    salted = df.withColumn(_SALT, F.pmod(F.xxhash64(salt_by), F.lit(GROUP_SALTS)))
    partial_aggs = salted.groupBy(*keys, _SALT).agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        )
    )
    group_window = Window.partitionBy(*keys)
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted.join(final_aggs, [*keys, _SALT]).drop(_SALT)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    condition: Column | None = None,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join a large, possibly skewed ``df`` to a lookup table that has few rows per ``key``.

    The lookup size is estimated unless ``lookup_bytes`` is given. Up to ``MAX_BROADCAST_BYTES`` it is broadcast
    and ``df`` is not shuffled. Larger tables fall back to ``salted_join``. ``how`` is inner, left, semi or anti.
    """
    if (
        _estimate_size_bytes(lookup) if lookup_bytes is None else lookup_bytes
    ) > MAX_BROADCAST_BYTES:
        return salted_join(df, lookup, key, how, condition)
    return df.join(
        F.broadcast(lookup.withColumnRenamed(key, "_key")),
        _build_join_condition(key, condition),
        how,
    ).drop("_key")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Shuffle-join ``df`` to a lookup table of any size with few rows per ``key``, salting the hot keys.

    The salt is derived from the input partition id, which spreads even identical rows. ``df`` is read twice.
    """
    lookup = lookup.withColumnRenamed(key, "_key")
    join_condition = _build_join_condition(key, condition)
    if df.isStreaming:
        n_salts = F.lit(STREAM_SALTS)
    else:
        hot_keys = find_hot_keys(df, key)
        n_salts = F.coalesce("_pieces", F.lit(1))
        df = df.join(hot_keys, key, "left").select(*df.columns, "_pieces")
        lookup = lookup.join(hot_keys.withColumnRenamed(key, "_key"), "_key", "left")
    salted = df.withColumn(_SALT, F.spark_partition_id() % n_salts).drop("_pieces")
    replicated_lookup = lookup.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), n_salts - 1))
    ).drop("_pieces")
    return salted.join(
        replicated_lookup, join_condition & (F.col(_SALT) == F.col("_piece")), how
    ).drop("_key", _SALT, "_piece")


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter ``df`` ahead of a join with a semi join on ``keys``, unless they are too large to broadcast."""
    if _estimate_size_bytes(keys) > MAX_BROADCAST_BYTES:
        return df
    return df.join(F.broadcast(keys), keys.columns, "left_semi")


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values with more than ``HOT_KEY_ROWS`` rows and their salt counts as ``_pieces``.

    A trillion rows can have at most 200,000 hot keys, so the result carries a broadcast hint.
    """
    salt_counts = df.groupBy(key).agg(
        F.ceil(F.count("*") / HOT_KEY_ROWS).alias("_pieces")
    )
    return F.broadcast(salt_counts.filter(F.col("_pieces") > 1))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than there are cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def _build_join_condition(key: str, condition: Column | None) -> Column:
    keys_match = F.col(key) == F.col("_key")
    return keys_match if condition is None else keys_match & condition


def _estimate_size_bytes(table: DataFrame) -> int:
    """Estimate a table's in-memory size from its size as text plus a fixed overhead per field and per row."""
    row_bytes = (
        F.octet_length(F.struct("*").cast("string")) + 8 * len(table.columns) + 32
    )
    return table.agg(F.sum(row_bytes)).first()[0] or 0
