"""Compact persisted summaries of pattern instances that can be queried without rescanning the logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.tokens import pattern_instances
from loglens.operators.lines import deduplicate_lines
from loglens.operators.ordering import BLOCK_BITS
from loglens.operators.payloads import SKETCH_BITS
from loglens.settings import DESIGNATED_PATTERN
from loglens.sources.stored import AppendOnlyTable, VersionedTable


class DailyInstanceSketches:
    """One HyperLogLog sketch of distinct pattern instances per day. Sketches can be merged across days."""

    def __init__(
        self, spark: SparkSession, path: str, pattern: str = DESIGNATED_PATTERN
    ) -> None:
        self.table = VersionedTable(spark, path, "log_date date, sketch binary")
        self._pattern = pattern

    def add(self, records: DataFrame) -> None:
        """Merge records into their daily sketches. This operation is idempotent."""
        instances = records.filter(F.col("ts").isNotNull()).select(
            F.col("ts").cast("date").alias("log_date"),
            _explode_instances("message", self._pattern),
        )
        new_sketches = instances.groupBy("log_date").agg(
            F.hll_sketch_agg("instance", SKETCH_BITS).alias("sketch")
        )
        sketches_by_day = new_sketches.union(self.table.read()).groupBy("log_date")
        self.table.commit(
            sketches_by_day.agg(F.hll_union_agg("sketch").alias("sketch"))
        )

    def weekly_distinct(self) -> DataFrame:
        """Estimate the daily and trailing 7-day distinct instance counts for each day that has an instance."""
        exploded_sketches = self.table.read().withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(6)))
        )
        rolling_counts = exploded_sketches.groupBy(
            F.date_add("log_date", F.col("age")).alias("log_date")
        ).agg(
            F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))).alias(
                "day_distinct"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_distinct"),
        )
        return rolling_counts.filter(F.col("day_distinct").isNotNull())


class ShardInstanceIndex:
    """A data-skipping index of the shards that may contain a given pattern instance.

    A shard's entry holds a 4-byte fingerprint of each of its instances. There are no false negatives,
    and a shard with k instances has a false positive rate of k in four billion. A very long shard has
    one entry per block of lines.
    """

    def __init__(
        self, spark: SparkSession, path: str, pattern: str = DESIGNATED_PATTERN
    ) -> None:
        schema = "source_file string, block long, fingerprints array<int>"
        self.table = AppendOnlyTable(spark, path, schema, ["source_file", "block"])
        self._pattern = pattern

    def add(self, lines: DataFrame) -> None:
        """Index complete shards. Previously indexed shards are left unchanged."""
        instances = lines.select("*", _explode_instances("line", self._pattern))
        instances_by_block = instances.groupBy(
            "source_file", F.shiftright("line_no", BLOCK_BITS).alias("block")
        )
        self.table.append(
            instances_by_block.agg(
                F.sort_array(F.collect_set(F.hash("instance"))).alias("fingerprints")
            )
        )

    def candidates(self, queries: DataFrame) -> DataFrame:
        """Return each ``instance`` in ``queries`` paired with every ``source_file`` that may contain it."""
        entries = self.table.read().select(
            "source_file", F.explode("fingerprints").alias("fingerprint")
        )
        matches = entries.join(queries, F.col("fingerprint") == F.hash("instance"))
        return matches.select("instance", "source_file").distinct()


def top_error_instances(
    lines: DataFrame, limit: int = 100, pattern: str = DESIGNATED_PATTERN
) -> DataFrame:
    """Return the top ``limit`` instances, ranked by how many lines containing ERROR they appear on."""
    error_instances = lines.filter(F.col("line").contains("ERROR")).select(
        "*", _explode_instances("line", pattern)
    )
    counts = deduplicate_lines(error_instances, "instance").groupBy("instance").count()
    return counts.orderBy(F.desc("count"), "instance").limit(limit).select("instance")


def _explode_instances(column: str, pattern: str) -> Column:
    return F.explode(pattern_instances(F.col(column), pattern)).alias("instance")
