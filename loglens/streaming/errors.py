"""Streaming jobs that correlate errors with records close in event time, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    to_epoch_us,
    add_microseconds,
    time_bucket_index,
)
from loglens.functions.columns import is_error
from loglens.operators.skew import join_lookup, prefilter_by_keys
from loglens.operators.timeline import placed_records
from loglens.sources.scratch import checkpoint
from loglens.sources.stored import (
    AppendOnlyTable,
    BatchTable,
    VersionedTable,
    get_distinct_days,
    log_date_in,
)
from loglens.streaming.job import StreamJob

# Target number of errors or warnings per salt value when joining a skewed time bucket.
GROUP_RECORDS = 100


class ErrorBursts(StreamJob):
    """Sessionize each host's errors into bursts, in which consecutive errors are less than ``gap_us`` apart.

    Errors in one time bucket of that width always share a burst, so each batch aggregates its new errors by host
    and bucket and merges them with the stored ``bursts`` of nearby days. A late error can merge two bursts.
    A burst is stored in every date partition it spans, so it can be found from any of them.
    """

    def __init__(self, spark: SparkSession, path: str, gap_us: int = MINUTE) -> None:
        super().__init__(spark, path)
        errors_schema = "record_id long, host string, ts timestamp_ntz, log_date date"
        bursts_schema = "host string, first_ts timestamp_ntz, last_ts timestamp_ntz, n long, log_date date"
        self.errors = AppendOnlyTable(
            spark, f"{path}/errors", errors_schema, ["record_id"]
        )
        self.bursts = VersionedTable(spark, f"{path}/bursts", bursts_schema, "log_date")
        self._gap_us = gap_us

    def transform(self, stream: DataFrame) -> DataFrame:
        errors = placed_records(stream).filter(is_error())
        return errors.select(
            "record_id", "host", "ts", F.col("ts").cast("date").alias("log_date")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Commit the bursts first, so an error is never marked as seen before it has been counted.
        if self.bursts.version() < batch_id:
            self._add_to_bursts(batch, batch_id)
        self.errors.append(batch)

    def result(self) -> DataFrame:
        return (
            self.bursts.read()
            .filter(F.col("log_date") == F.col("first_ts").cast("date"))
            .drop("log_date")
        )

    def _add_to_bursts(self, batch: DataFrame, batch_id: int) -> None:
        ts, gap = F.col("ts"), F.lit(self._gap_us)
        nearby_days = get_distinct_days(
            _explode_by_day(
                batch.withColumns(
                    {
                        "first_ts": add_microseconds(ts, -gap),
                        "last_ts": add_microseconds(ts, gap),
                    }
                )
            )
        )
        days = {
            *nearby_days,
            *get_distinct_days(_explode_by_day(self.bursts.read(nearby_days))),
        }
        buckets = (
            self.errors.unseen(batch)
            .groupBy("host", time_bucket_index(ts, self._gap_us).alias("slot"))
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                F.count("*").alias("n"),
            )
        )
        host_window = Window.partitionBy("host").orderBy("first_ts")
        prev_max_ts = F.max("last_ts").over(
            host_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        merged_df = (
            buckets.drop("slot")
            .unionByName(self.bursts.read(days).drop("log_date").distinct())
            .withColumn(
                "after_gap", F.col("first_ts") >= add_microseconds(prev_max_ts, gap)
            )
            .withColumn("burst", F.count_if("after_gap").over(host_window))
            .groupBy("host", "burst")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.sum("n").alias("n"),
            )
        )
        self.bursts.commit(
            _explode_by_day(merged_df).filter(log_date_in(days)),
            batch_id,
            replacing=days,
        )


def _explode_by_day(spans: DataFrame) -> DataFrame:
    """Explode each row into one row per ``log_date`` from ``first_ts`` through ``last_ts``."""
    days = F.sequence(F.col("first_ts").cast("date"), F.col("last_ts").cast("date"))
    return spans.withColumn("log_date", F.explode(days))


class WarningErrorPairs(StreamJob):
    """Pair each error with the warnings logged by the same host and thread up to ``max_lead_us`` before it.

    Warnings and errors are persisted on arrival. Each batch's new records are joined to each other and to
    stored records close in time, so a pair is emitted when its second record arrives.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_lead_us: int = 10 * SECOND
    ) -> None:
        if not 0 < max_lead_us <= DAY:
            raise ValueError("max_lead_us must be positive and at most a day")
        super().__init__(spark, path)
        schema = "record_id long, host string, thread string, slot long, level string, ts timestamp_ntz, log_date date"
        self.events = AppendOnlyTable(spark, f"{path}/events", schema, ["record_id"])
        self.pairs = BatchTable(
            spark, f"{path}/pairs", "error_id long, warning_id long, lead_us long"
        )
        self._max_lead_us = max_lead_us

    def transform(self, stream: DataFrame) -> DataFrame:
        events = placed_records(stream).filter(
            F.col("thread").isNotNull() & F.col("level").isin("WARN", "ERROR")
        )
        ts = F.col("ts")
        bucket = time_bucket_index(ts, self._max_lead_us).alias("slot")
        return events.select(
            "record_id",
            "host",
            "thread",
            bucket,
            "level",
            ts,
            ts.cast("date").alias("log_date"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        lookup_keys = batch.withColumn("step", F.explode(F.lit([-1, 0, 1]))).select(
            "host",
            "thread",
            (F.col("slot") + F.col("step")).alias("slot"),
            add_microseconds(F.col("ts"), F.col("step") * self._max_lead_us)
            .cast("date")
            .alias("log_date"),
        )
        stored_df = prefilter_by_keys(
            self.events.read(get_distinct_days(lookup_keys)),
            lookup_keys.drop("log_date"),
        )
        new_df = self.events.unseen(batch).withColumn("is_new", F.lit(True))
        # Commit the pairs first, so a record is never marked as seen before its pairs are stored.
        if self.pairs.last_batch() < batch_id:
            self.pairs.add(
                self._pair(
                    new_df.unionByName(stored_df.withColumn("is_new", F.lit(False)))
                ),
                batch_id,
            )
        self.events.append(batch)

    def result(self) -> DataFrame:
        return self.pairs.read()

    def _pair(self, events: DataFrame) -> DataFrame:
        """Range-join errors to warnings on buckets of width ``max_lead_us``, comparing only records close in time.

        During a spike the join output far exceeds its input, which adaptive query execution cannot predict. Both
        sides of a skewed bucket are therefore salted, and each combination of salts is joined separately.
        """
        buckets = F.when(is_error(), F.array("slot")).otherwise(
            F.array("slot", F.col("slot") + 1)
        )
        # Join new errors to all warnings, and stored errors only to new warnings.
        warning_flags = F.when(F.col("is_new"), F.lit([True, False])).otherwise(
            F.lit([True])
        )
        join_flags = F.when(is_error(), F.array("is_new")).otherwise(warning_flags)
        candidates = events.withColumn("slot", F.explode(buckets)).withColumn(
            "of_new_errors", F.explode(join_flags)
        )
        join_key = F.struct("host", "thread", "slot", "of_new_errors").alias("meeting")
        candidates = checkpoint(
            candidates.select(
                join_key, "level", "record_id", to_epoch_us(F.col("ts")).alias("time")
            )
        )

        sides = {"error": F.count_if(is_error()), "warning": F.count_if(~is_error())}
        salt_counts = candidates.groupBy("meeting").agg(
            *(F.ceil(n / GROUP_RECORDS).alias(name) for name, n in sides.items())
        )
        sized_df = join_lookup(
            candidates, salt_counts.filter("error + warning > 2"), "meeting", "left"
        ).fillna(1, list(sides))
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))

        def add_salt(df: DataFrame, side: str, other: str) -> DataFrame:
            replicated_df = df.filter(F.col(other) > 0).withColumn(
                other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))
            )
            salted_df = replicated_df.withColumn(
                side, F.pmod(F.xxhash64("record_id"), side)
            )
            return (
                salted_df.repartition(n_partitions, "meeting", *sides)
                .hint("merge")
                .alias(f"{side}s")
            )

        errors = add_salt(sized_df.filter(is_error()), *sides)
        warnings = add_salt(sized_df.filter(~is_error()), *reversed(sides))
        pairs = errors.join(warnings, ["meeting", *sides]).selectExpr(
            "errors.record_id AS error_id",
            "warnings.record_id AS warning_id",
            "errors.time - warnings.time AS lead_us",
        )
        return pairs.filter(F.col("lead_us").between(0, self._max_lead_us))
