"""Skew handling: split the few groups that are too large for one task, even if all their rows are identical."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.columns import div
from loglens.operators.ordering import with_position
from loglens.operators.skew import join_lookup
from loglens.sources.scratch import materialize_scratch_table


def split_skewed_groups(
    df: DataFrame,
    skewed_keys: DataFrame,
    rows_per_part: int,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based ``part`` column that splits each skewed group into chunks of ``rows_per_part`` rows.

    The columns of ``skewed_keys`` are the grouping keys. Only rows in the listed groups are sorted by ``order_by``,
    using a distributed sort. All other rows get part 0.
    """
    group_key = F.struct(*skewed_keys.columns).alias("group")
    skewed_groups = materialize_scratch_table(
        skewed_keys.select(group_key), "crowded-groups"
    )
    keyed = df.select(group_key, F.struct("*").alias("row"))
    # Break ties between identical rows by input partition ID so that the sort can spread them across tasks.
    skewed_rows = join_lookup(keyed, skewed_groups, "group", "semi").withColumn(
        "origin", F.spark_partition_id()
    )
    numbered_rows = with_position(
        skewed_rows, [*(F.col("row")[name] for name in order_by), "origin"], ["group"]
    )
    non_skewed_rows = join_lookup(keyed, skewed_groups, "group", "anti").withColumn(
        "position", F.lit(1)
    )
    part = div(F.col("position") - 1, rows_per_part).alias("part")
    return numbered_rows.select("row.*", part).union(
        non_skewed_rows.select("row.*", part)
    )
