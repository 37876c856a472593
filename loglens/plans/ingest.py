"""Incremental ingestion of raw shards into a typed log table and a daily report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.clock import add_microseconds, time_of_day
from loglens.functions.columns import with_pushdown_barrier
from loglens.functions.layout import LINE_FIELDS, is_well_formed, extract_line_fields
from loglens.functions.shard_names import shard_date
from loglens.functions.tokens import extract_hit_levels
from loglens.operators.lines import (
    LINE_KEY,
    filter_dated_lines,
    deduplicate_lines,
    parse_logs,
)
from loglens.sources.shards import read_new_shards
from loglens.sources.stored import AppendOnlyTable, BatchTable, VersionedTable


class LogTable:
    """Stores typed log rows by day in ``table``, and rejected lines with their reason in ``quarantine``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        lineage_schema = "source_file string, line_no long, host string"
        record_schema = "ts timestamp_ntz, thread string, level string, logger string, message string, log_date date"
        self.table = AppendOnlyTable(
            spark, f"{path}/table", f"{lineage_schema}, {record_schema}", LINE_KEY
        )
        quarantine_schema = f"{lineage_schema}, line string, reason string"
        self.quarantine = AppendOnlyTable(
            spark, f"{path}/quarantine", quarantine_schema, LINE_KEY
        )
        self.loaded_shards = BatchTable(
            spark, f"{path}/loaded_shards", "source_file string, size_bytes long"
        )
        self._spark = spark

    def load_folder(self, source: str) -> None:
        """Load the shards at ``source`` that are new or have grown since the last call."""
        for shards, lines in read_new_shards(
            self._spark, source, self.loaded_shards.read()
        ):
            self.load(lines)
            self.loaded_shards.add(shards, self.loaded_shards.last_batch() + 1)

    def load(self, lines: DataFrame) -> None:
        """Append lines that have not been loaded yet, deriving each line's date from its file name."""
        line = F.col("line")
        parsed = filter_dated_lines(lines).withColumn(
            "fields", with_pushdown_barrier(extract_line_fields(line))
        )
        fields = {
            name: F.get("fields", index) for index, name in enumerate(LINE_FIELDS)
        }
        valid_records = parsed.filter(F.size("fields") == len(fields)).withColumns(
            fields
        )
        ts = add_microseconds(
            F.col("log_date").cast("timestamp_ntz"), time_of_day(F.col("time"))
        )
        self.table.append(
            valid_records.withColumns(
                {"ts": ts, "logger": F.nullif("logger", F.lit(""))}
            )
        )

        is_undated = shard_date(F.col("source_file")).isNull()
        reason = F.when(is_undated, "undated file").otherwise("bad layout")
        self.quarantine.append(
            lines.filter(is_undated | ~is_well_formed(line)).withColumn(
                "reason", reason
            )
        )


class DailyLevelReport:
    """Hit count, file count and max payload length per day and level, updated incrementally from new shards.

    A load first writes the metrics of each new shard as a batch of ``loaded_shards``, then merges that
    batch into ``report``, using the batch id as the version. Each step is atomic, and the next load
    completes an interrupted merge, so no shard is counted twice. Shards without a date in their file
    name are recorded but excluded from the report.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        shard_schema = (
            "source_file string, level string, n long, max_len long, log_date date"
        )
        report_schema = (
            "log_date date, level string, n long, n_files long, max_len long"
        )
        self.loaded_shards = BatchTable(spark, f"{path}/loaded_shards", shard_schema)
        self.report = VersionedTable(spark, f"{path}/report", report_schema)
        self._spark = spark

    def load_folder(self, source: str) -> None:
        """Merge the new shards at ``source`` into the report without reading those already loaded."""
        self._finish_stopped_merge()
        for _, lines in read_new_shards(
            self._spark, source, self.loaded_shards.read().select("source_file")
        ):
            self.load(lines)

    def load(self, lines: DataFrame) -> None:
        """Merge the shards in ``lines`` that have not been loaded yet. Each shard must be complete."""
        self.load_figures(compute_shard_metrics(lines))

    def load_figures(self, shard_metrics: DataFrame) -> None:
        """Like ``load``, but takes metrics precomputed by ``compute_shard_metrics``."""
        self._finish_stopped_merge()
        batch_id = self.loaded_shards.last_batch() + 1
        self.loaded_shards.add(
            shard_metrics.join(self.loaded_shards.read(), "source_file", "anti"),
            batch_id,
        )
        self._merge(batch_id)

    def _finish_stopped_merge(self) -> None:
        if self.report.version() < (batch_id := self.loaded_shards.last_batch()):
            self._merge(batch_id)

    def _merge(self, batch_id: int) -> None:
        shard_metrics = self.loaded_shards.read(batch_id).dropna(
            subset=["log_date", "level"]
        )
        current_report = self.report.read()
        combined = current_report.unionByName(
            shard_metrics.withColumn("n_files", F.lit(1)).select(current_report.columns)
        )
        merged = combined.groupBy("log_date", "level").agg(
            F.sum("n").alias("n"),
            F.sum("n_files").alias("n_files"),
            F.max("max_len").alias("max_len"),
        )
        self.report.commit(merged, batch_id)


def compute_shard_metrics(lines: DataFrame) -> DataFrame:
    """Compute hit count and max payload length per shard and level. Lines without a hit count under a null level."""
    hits = parse_logs(lines).select(
        "*",
        F.posexplode_outer(extract_hit_levels(F.col("line"))).alias("hit_no", "level"),
    )
    metrics = (
        deduplicate_lines(
            hits, "hit_no", "level", F.length("payload").cast("long").alias("length")
        )
        .groupBy("source_file", "level")
        .agg(F.count("*").alias("n"), F.max("length").alias("max_len"))
    )
    return metrics.withColumn("log_date", shard_date(F.col("source_file")))
