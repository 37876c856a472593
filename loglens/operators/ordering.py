"""Skew-resistant running aggregates over ordered groups of any size.

A plain window processes a whole group in one task, and a single day, host or file can hold much of the data.
This module splits each group into consecutive blocks of bounded size. Windows run within each block, and a
table with one row per block carries their results over to the following blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loglens.sources.scratch import checkpoint

BLOCK = "_block"
PLACE = "_place"
BLOCK_BITS = 16

_CARRY = "_carry"
_COPY = "_copy"
_last_non_null = partial(F.last, ignorenulls=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by the ``BLOCK`` and ``PLACE`` columns.

    Keys must not be null; wrap nullable ones in a struct. Every ``with_`` method returns the original
    rows with one additional column.
    """

    rows: DataFrame
    keys: Sequence[str]
    # The partition count when each partition is one block, otherwise None.
    n_sorted_blocks: int | None = None

    @classmethod
    def by_number(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        sequence_col: str,
        block_bits: int = BLOCK_BITS,
    ) -> OrderedGroups:
        """Order by an integer column that is unique within each group, in blocks of ``2 ** block_bits`` values."""
        with_blocks = df.withColumns(
            {BLOCK: F.shiftright(sequence_col, block_bits), PLACE: F.col(sequence_col)}
        )
        # Catalyst infers this filter on the per-block side of the join. Applying it to both enables shuffle reuse.
        return cls(
            with_blocks.filter(
                reduce(and_, (F.col(name).isNotNull() for name in (*keys, BLOCK)))
            ),
            keys,
        )

    @classmethod
    def by_sorting(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        distinct: bool = False,
    ) -> OrderedGroups:
        """Order by arbitrary columns, using evenly sized range partitions as blocks.

        With ``distinct``, exact duplicate rows are dropped, and ``order_by`` must contain only column names.
        """
        partitioned = df.repartitionByRange(*keys, *order_by)
        if distinct:
            # Sorting makes duplicates adjacent, so dropping them needs neither a shuffle nor a hash table.
            other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
            dedup_window = Window.partitionBy(*keys, *order_by, *other_cols).orderBy(
                F.lit(0)
            )
            partitioned = (
                partitioned.withColumn(_COPY, F.row_number().over(dedup_window))
                .filter(F.col(_COPY) == 1)
                .drop(_COPY)
            )
        return cls.as_sorted(partitioned.sortWithinPartitions(*keys, *order_by), keys)

    @classmethod
    def as_sorted(cls, df: DataFrame, keys: Sequence[str]) -> OrderedGroups:
        """Wrap a globally sorted DataFrame, using its partitions as blocks.

        Spark picks range boundaries by sampling, so the rows are checkpointed to ensure that later
        actions and retried tasks all see the same blocks.
        """
        with_blocks = df.withColumns(
            {BLOCK: F.spark_partition_id(), PLACE: F.monotonically_increasing_id()}
        )
        checkpointed = checkpoint(with_blocks)
        return cls(checkpointed, keys, checkpointed.rdd.getNumPartitions())

    def with_position(
        self, name: str = "position", few_groups: bool = False
    ) -> DataFrame:
        """Add a 1-based row number within each group.

        With ``few_groups``, sorted blocks are numbered without shuffling their rows. This broadcasts one
        row per group and one per block, so it suits low-cardinality keys such as days.
        """
        if not few_groups or self.n_sorted_blocks is None:
            return self.with_total_before(name, F.lit(1)).withColumn(
                name, F.col(name) + 1
            )

        # PLACE is contiguous in a sorted block, so one offset per group and block converts it to a row number.
        first, last = F.col("_first"), F.col("_last")
        spans = self.rows.groupBy(*self.keys, F.col(BLOCK).alias("_span")).agg(
            F.min(PLACE).alias("_first"), F.max(PLACE).alias("_last")
        )
        running_counts = OrderedGroups.by_number(
            spans, self.keys, "_span"
        ).with_total_before("_before", last - first + 1)
        offsets = running_counts.select(
            *self.keys,
            F.col("_span").alias(BLOCK),
            (F.col("_before") + 1 - first).alias(_CARRY),
        )
        joined = self.rows.join(F.broadcast(offsets), [*self.keys, BLOCK], "left")
        return joined.select(
            *self.rows.drop(BLOCK, PLACE, name).columns,
            (F.col(PLACE) + F.col(_CARRY)).alias(name),
        )

    def with_total_before(self, name: str, value: Column) -> DataFrame:
        """Add the sum of ``value`` over the group's preceding rows, or 0 if there are none."""
        block_sum = F.sum(value).over(self._rows_up_to(-1))
        total = F.coalesce(block_sum, F.lit(0)) + F.coalesce(_CARRY, F.lit(0))
        return self._with(name, total, self._carries(F.sum(value), F.sum))

    def with_total_in_place(self, name: str, value: Column) -> DataFrame:
        """Compute ``with_total_before`` for wide rows in sorted blocks; ``value`` must not be null.

        Uses an Arrow UDF because a window would shuffle the rows. Only the values and a hash of the keys
        are sent to Python.
        """

        @F.arrow_udf("long")
        def exclusive_prefix_sum(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            last_group, carry = None, 0
            for groups, values in (map(pa.Array.to_numpy, batch) for batch in batches):
                prefix_sums = np.cumsum(values) - values
                is_group_start = np.concatenate(([False], groups[1:] != groups[:-1]))
                group_starts = np.maximum.accumulate(
                    np.arange(len(values)) * is_group_start
                )
                totals = (
                    prefix_sums
                    - prefix_sums[group_starts]
                    + carry * (groups == last_group)
                )
                last_group = groups[-1]
                carry = totals[-1] + values[-1]
                yield pa.array(totals)

        # The totals depend on preceding rows, so mark the UDF nondeterministic to prevent filter pushdown.
        block_sum = exclusive_prefix_sum.asNondeterministic()(
            F.xxhash64(*self.keys), value.cast("long")
        )
        carries = self._carries(F.sum(value), F.sum)
        joined = self.rows.withColumn(name, block_sum).join(
            carries, [*self.keys, BLOCK], "left"
        )
        return joined.withColumn(name, F.col(name) + F.coalesce(_CARRY, F.lit(0))).drop(
            BLOCK, PLACE, _CARRY
        )

    def with_latest(self, name: str, value: Column) -> DataFrame:
        """Add the group's last non-null ``value``, up to and including the current row and any rows tied with it."""
        return self._with_last_known(
            name, value, Window.partitionBy(*self.keys, BLOCK).orderBy(PLACE)
        )

    def with_previous(self, name: str, value: Column) -> DataFrame:
        """Add the group's last non-null ``value`` before the current row."""
        return self._with_last_known(name, value, self._rows_up_to(-1))

    def with_run_start(self, name: str) -> DataFrame:
        """Add the start of each row's run of consecutive numbers, for groups created with ``by_number``.

        If a gap precedes the row within its block, the run starts right after the latest such gap. Otherwise it
        starts at the block's first number or, if that continues the previous block, at the last run start
        in an earlier block.
        """
        seq_no = F.col(PLACE)
        block_window = Window.partitionBy(*self.keys, BLOCK).orderBy(PLACE)
        start_after_gap = F.when(F.lag(seq_no).over(block_window) + 1 < seq_no, seq_no)
        with_starts = self.rows.withColumn(
            name, F.max(start_after_gap).over(self._rows_up_to(Window.currentRow))
        )

        blocks = with_starts.groupBy(*self.keys, BLOCK).agg(
            F.min(seq_no).alias("_first"),
            F.max(seq_no).alias("_last"),
            F.max(name).alias("_last_start"),
        )
        group_window = Window.partitionBy(*self.keys).orderBy(BLOCK)
        new_run_start = F.when(
            ~(F.lag("_last").over(group_window) + 1).eqNullSafe(F.col("_first")),
            F.col("_first"),
        )
        previous_run_start = F.max(F.coalesce("_last_start", "_own_start")).over(
            self._earlier_blocks()
        )
        carries = blocks.withColumn("_own_start", new_run_start).select(
            *self.keys,
            BLOCK,
            F.coalesce("_own_start", previous_run_start).alias(_CARRY),
        )
        return OrderedGroups(with_starts, self.keys)._with(
            name, F.coalesce(name, _CARRY), carries
        )

    def _with_last_known(
        self, name: str, value: Column, window: WindowSpec
    ) -> DataFrame:
        last_value = _last_non_null(value).over(window)
        block_agg = F.max_by(value, F.when(value.isNotNull(), F.col(PLACE)))
        return self._with(
            name,
            F.coalesce(last_value, _CARRY),
            self._carries(block_agg, _last_non_null),
        )

    def _carries(
        self, block_agg: Column, combine: Callable[[str], Column]
    ) -> DataFrame:
        """Compute each block's carry-over value from the preceding blocks of its group, omitting nulls."""
        blocks = self.rows.groupBy(*self.keys, BLOCK).agg(block_agg.alias(_CARRY))
        carries = blocks.withColumn(
            _CARRY, combine(_CARRY).over(self._earlier_blocks())
        )
        carries = carries.filter(F.col(_CARRY).isNotNull())
        if self.n_sorted_blocks is None:
            return carries
        # Safe to broadcast: only a sorted partition's first group can have a carry, and the first partition has none.
        return F.broadcast(carries if self.n_sorted_blocks > 1 else carries.limit(0))

    def _with(self, name: str, value: Column, carries: DataFrame) -> DataFrame:
        columns = [
            column for column in self.rows.columns if column not in (BLOCK, PLACE, name)
        ]
        df = self.rows
        if (self.n_sorted_blocks or 0) > 1:
            # Each block is sized for one task, and hash partitioning would put several in the same partition.
            df = df.repartitionById(self.n_sorted_blocks, BLOCK)
        return df.join(carries, [*self.keys, BLOCK], "left").select(
            *columns, value.alias(name)
        )

    def _rows_up_to(self, frame_end: int) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys, BLOCK)
            .orderBy(PLACE)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def _earlier_blocks(self) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys)
            .orderBy(BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number by ``order_by``, per group of ``keys`` or over all rows."""
    return OrderedGroups.by_sorting(df, keys, order_by).with_position()


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``position``.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled in full.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("position", position).filter(F.col("position") <= limit)
    return top_rows.withColumn("position", F.col("position").cast("long"))
