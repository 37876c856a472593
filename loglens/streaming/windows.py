"""Event-time window aggregations over streaming log records."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.clock import (
    DAY,
    MINUTE,
    add_microseconds,
    time_bucket_index,
    time_bucket_start,
)
from loglens.functions.columns import is_error
from loglens.operators.timeline import placed_records
from loglens.settings import LEVELS
from loglens.sources.scratch import checkpoint
from loglens.sources.stored import (
    BatchTable,
    VersionedTable,
    get_distinct_days,
    log_date_in,
)
from loglens.sources.tables import SCHEMAS
from loglens.streaming.job import StreamJob


class MinuteLevelWindows(StreamJob):
    """Count on-time and late rows per level in one-minute tumbling windows.

    Lateness is based on each row's ``received_at``, so it does not depend on micro-batch
    boundaries. Late rows are also stored in ``late_rows``.
    """

    caches_batches = False

    def __init__(
        self, spark: SparkSession, path: str, allowed_delay_us: int = 10 * MINUTE
    ) -> None:
        super().__init__(spark, path)
        schema = "log_date date, window_start timestamp_ntz, level string, n_on_time long, n_late long"
        self.counts = VersionedTable(spark, f"{path}/counts", schema, "log_date")
        self.late_rows = BatchTable(spark, f"{path}/late_rows", SCHEMAS["log_records"])
        self._allowed_delay_us = allowed_delay_us

    def transform(self, stream: DataFrame) -> DataFrame:
        is_late = F.col("received_at") > add_microseconds(
            F.col("ts"), F.lit(self._allowed_delay_us)
        )
        return stream.filter(
            F.col("ts").isNotNull() & F.col("level").isin(*LEVELS)
        ).withColumn("is_late", is_late)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self.counts.version() >= batch_id:
            return
        self.late_rows.add(batch.filter("is_late").drop("is_late"), batch_id)
        updates = batch.select(
            F.col("ts").cast("date").alias("log_date"),
            _minute_start().alias("window_start"),
            "level",
            (~F.col("is_late")).cast("long").alias("n_on_time"),
            F.col("is_late").cast("long").alias("n_late"),
        )
        windows = (
            self.counts.read(get_distinct_days(updates))
            .unionByName(updates)
            .groupBy("log_date", "window_start", "level")
        )
        self.counts.commit(
            windows.agg(*(F.sum(name).alias(name) for name in ("n_on_time", "n_late"))),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.counts.read().drop("log_date")


class ErrorRateAlerts(StreamJob):
    """Alert on high per-host error rates in sliding windows with a one-minute slide.

    A late row can trigger or retract an alert. Each batch is merged into ``counts`` by host and minute,
    then the ``alerts`` partitions for the affected days are overwritten.
    """

    caches_batches = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_minutes: int = 5,
        min_rows: int = 10,
        one_in: int = 5,
    ) -> None:
        if not 0 < window_minutes * MINUTE <= DAY:
            raise ValueError("a window must last from a minute to a day")
        super().__init__(spark, path)
        common_fields = "n long, n_errors long, log_date date"
        counts_schema, alerts_schema = (
            f"host string, {time_col} timestamp_ntz, {common_fields}"
            for time_col in ("minute", "window_start")
        )
        self.counts = VersionedTable(spark, f"{path}/counts", counts_schema, "log_date")
        self.alerts = VersionedTable(spark, f"{path}/alerts", alerts_schema, "log_date")
        self._window_minutes = window_minutes
        self._min_rows = min_rows
        self._one_in = one_in

    def transform(self, stream: DataFrame) -> DataFrame:
        return placed_records(stream).select(
            "host", _minute_start().alias("minute"), "level"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self.alerts.version() >= batch_id:
            return
        sums = F.sum("n").alias("n"), F.sum("n_errors").alias("n_errors")
        by_minute = batch.groupBy(
            "host", "minute", F.col("minute").cast("date").alias("log_date")
        )
        updates = checkpoint(
            by_minute.agg(
                F.count("*").alias("n"), F.count_if(is_error()).alias("n_errors")
            )
        )
        if self.counts.version() < batch_id:
            merged = self.counts.read(get_distinct_days(updates)).unionByName(updates)
            self.counts.commit(
                merged.groupBy("host", "minute", "log_date").agg(*sums), batch_id
            )

        # Windows can span midnight, so read the next day's counts as well.
        days = get_distinct_days(self._in_windows(updates))
        minute_counts = self.counts.read(
            [*days, *(date.fromisoformat(day) + timedelta(1) for day in days)]
        )
        windows = (
            self._in_windows(minute_counts)
            .filter(log_date_in(days))
            .groupBy("host", "window_start", "log_date")
            .agg(*sums)
        )
        is_alert = (F.col("n") >= self._min_rows) & (
            F.col("n_errors") * self._one_in >= F.col("n")
        )
        self.alerts.commit(windows.filter(is_alert), batch_id, replacing=days)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("log_date")

    def _in_windows(self, minute_counts: DataFrame) -> DataFrame:
        """Explode each row into one row per window containing its minute, with ``log_date`` as the window start date."""
        exploded = minute_counts.withColumn(
            "age", F.explode(F.lit(list(range(self._window_minutes))))
        )
        start = add_microseconds(F.col("minute"), -F.col("age").cast("long") * MINUTE)
        return exploded.withColumns(
            {"window_start": start, "log_date": start.cast("date")}
        )


def _minute_start() -> Column:
    return time_bucket_start(time_bucket_index(F.col("ts"), MINUTE), MINUTE)
