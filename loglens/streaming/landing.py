"""Streaming jobs that write each row to a table exactly once, no matter how late a duplicate arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.layout import DECLARED_LEVELS
from loglens.operators.lines import LINE_KEY, match_pattern, parse_logs
from loglens.settings import DESIGNATED_PATTERN
from loglens.sources.stored import AppendOnlyTable
from loglens.streaming.job import StreamJob


class RecordIngest(StreamJob):
    """Write valid log records to ``table`` by day, and invalid ones to ``quarantine`` with a rejection reason."""

    caches_batches = False

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        fields = "ts timestamp_ntz, host string, thread string, level string, logger string, message string"
        key = ["record_id"]
        self.table = AppendOnlyTable(
            spark, f"{path}/table", f"record_id long, log_date date, {fields}", key
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{path}/quarantine", f"record_id long, {fields}, reason string", key
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        has_valid_level = F.coalesce(
            F.col("level").isin(*DECLARED_LEVELS), F.lit(False)
        )
        reason = F.when(F.col("ts").isNull(), "missing time").when(
            ~has_valid_level, "unknown level"
        )
        return stream.withColumns(
            {"log_date": F.col("ts").cast("date"), "reason": reason}
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch.filter(F.col("reason").isNull()))
        self.quarantine.append(batch.filter(F.col("reason").isNotNull()))

    def result(self) -> DataFrame:
        return self.table.read()


class PatternAlerts(StreamJob):
    """Emit one alert per line of a ``log_lines`` stream that contains ERROR and whose payload matches the pattern."""

    def __init__(
        self, spark: SparkSession, path: str, pattern: str = DESIGNATED_PATTERN
    ) -> None:
        super().__init__(spark, path)
        schema = "source_file string, line_no long, host string, payload string, instances array<string>"
        self.table = AppendOnlyTable(spark, f"{path}/alerts", schema, LINE_KEY)
        self._pattern = pattern

    def transform(self, stream: DataFrame) -> DataFrame:
        errors = parse_logs(stream.filter(F.col("line").contains("ERROR")))
        return match_pattern(errors, self._pattern).select(
            *LINE_KEY, "host", "payload", "instances"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch)

    def result(self) -> DataFrame:
        return self.table.read()
