"""Split overlapping ranges into disjoint segments and join rows to them.

A range join would match each row to every range that contains it. Instead, each segment is assigned to
the first range that covers it, so a row is equi-joined to only the few segments in its time bucket, and
at most one of them contains it. Ranges and segments have the columns ``interval_id``, ``lo`` and ``hi``,
and span the half-open interval ``lo <= time < hi`` in microseconds.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.columns import with_pushdown_barrier
from loglens.operators.skew import join_lookup
from loglens.sources.scratch import checkpoint

# Range lists are configuration and usually short. Up to this many ranges are split on the driver in under a second.
MAX_IN_MEMORY_RANGES = 50_000

# Joins use buckets of 2**22 microseconds (4 seconds); distributed splitting uses buckets of 2**32 (72 minutes).
_BUCKET_BITS = 22
_STRETCH_BITS = 32
# Estimated size of one labeled segment in a broadcast table.
_ROW_BYTES = 128


@dataclass(frozen=True)
class Segments:
    """A table of segments and its row count after being exploded into time buckets."""

    table: DataFrame
    n_bucket_rows: int

    @classmethod
    def cut(cls, ranges: DataFrame, group_cols: Sequence[str] = ()) -> Segments:
        """Split ranges at every boundary. Each segment inherits the columns of the lowest-id range covering it.

        Each group defined by ``group_cols`` is split independently.
        """
        collected = ranges.limit(MAX_IN_MEMORY_RANGES + 1).toArrow()
        if collected.num_rows > MAX_IN_MEMORY_RANGES:
            table = checkpoint(_build_segments_distributed(ranges, group_cols))
            return cls(
                table, _explode_into_buckets(table, _BUCKET_BITS, "_bucket").count()
            )
        ranges_by_group = defaultdict(list)
        for row in collected.to_pylist():
            ranges_by_group[tuple(row[name] for name in group_cols)].append(row)
        segments = [
            segment
            for rows in ranges_by_group.values()
            for segment in _sweep_line_segments(rows)
        ]
        table = ranges.sparkSession.createDataFrame(
            pa.Table.from_pylist(segments, collected.schema), ranges.schema
        )
        return cls(
            table,
            sum(
                ((row["hi"] - 1) >> _BUCKET_BITS) - (row["lo"] >> _BUCKET_BITS) + 1
                for row in segments
            ),
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row to the segments that contain its ``time_us``, at most one per range group."""
        time = F.col("time_us")
        bucketed_rows = df.withColumn(
            "time_us", with_pushdown_barrier(time)
        ).withColumn("_bucket", F.shiftright(time, _BUCKET_BITS))
        bucketed_segments = _explode_into_buckets(self.table, _BUCKET_BITS, "_bucket")
        in_range = (F.col("lo") <= time) & (time < F.col("hi"))
        return join_lookup(
            bucketed_rows,
            bucketed_segments,
            "_bucket",
            how,
            in_range,
            self.n_bucket_rows * _ROW_BYTES,
        ).drop("_bucket")


def _sweep_line_segments(ranges: list[dict]) -> Iterator[dict]:
    """Yield segments by sweeping the sorted boundaries, keeping active ranges in a min-heap keyed by id."""
    pending = sorted(ranges, key=lambda row: -row["lo"])
    active = []
    for lo, hi in pairwise(
        sorted({row[bound] for row in ranges for bound in ("lo", "hi")})
    ):
        while pending and pending[-1]["lo"] == lo:
            row = pending.pop()
            heapq.heappush(active, (row["interval_id"], len(pending), row))
        while active and active[0][-1]["hi"] <= lo:
            heapq.heappop(active)
        if active:
            yield {**active[0][-1], "lo": lo, "hi": hi}


def _build_segments_distributed(
    ranges: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Build segments in Spark for any number of ranges, without a pairwise range join.

    Each range is covered by at most two aligned tiles of every power-of-two size, and each boundary
    looks up the one tile of each size that contains it.
    """
    tile_bits_expr = f"explode(sequence(0, {_STRETCH_BITS})) AS bits"
    clipped_ranges = _explode_into_buckets(ranges, _STRETCH_BITS, "stretch").selectExpr(
        *group_cols,
        "interval_id",
        f"greatest(lo, stretch << {_STRETCH_BITS}) AS lo",
        f"least(hi, (stretch + 1) << {_STRETCH_BITS}) AS hi",
    )
    tiles = (
        clipped_ranges.selectExpr("*", tile_bits_expr)
        .selectExpr(
            "*", "((lo - 1) >> bits) + 1 AS first_tile", "(hi >> bits) - 1 AS last_tile"
        )
        .filter("first_tile <= last_tile")
        .selectExpr("*", "explode(array(first_tile, last_tile)) AS tile")
        .groupBy(*group_cols, "bits", "tile")
        .agg(F.min("interval_id").alias("interval_id"))
    )
    boundaries = (
        clipped_ranges.selectExpr(*group_cols, "explode(array(lo, hi)) AS lo")
        .distinct()
        .selectExpr("*", tile_bits_expr)
        .selectExpr("*", "lo >> bits AS tile")
        .join(tiles, [*group_cols, "bits", "tile"], "left")
        .groupBy(*group_cols, "lo")
        .agg(F.min("interval_id").alias("interval_id"))
    )
    bucket = F.shiftright("lo", _STRETCH_BITS)
    next_boundary = F.lead("lo").over(
        Window.partitionBy(*group_cols, bucket).orderBy("lo")
    )
    segments = boundaries.withColumn(
        "hi", F.coalesce(next_boundary, F.shiftleft(bucket + 1, _STRETCH_BITS))
    )
    return segments.join(ranges.drop("lo", "hi"), [*group_cols, "interval_id"]).select(
        ranges.columns
    )


def _explode_into_buckets(ranges: DataFrame, bits: int, name: str) -> DataFrame:
    """Explode each range into one row per aligned bucket of ``2 ** bits`` microseconds that it overlaps."""
    bucket_ids = F.sequence(
        F.shiftright("lo", bits), F.shiftright(F.col("hi") - 1, bits)
    )
    return ranges.withColumn(name, F.explode(bucket_ids))
