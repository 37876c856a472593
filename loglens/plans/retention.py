"""A persisted log table with a retention policy that aggregates expired records into daily counts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sources.stored import VersionedTable
from loglens.sources.tables import SCHEMAS

RETAINED_LEVELS = ("ERROR",)

_RECORDS, _SUMMARY = "records", "summary"
_SUMMARY_KEYS = ("log_date", "host", "level")


class RetainedLog:
    """Deduplicated log records partitioned by day, with counts of expired records per day, host and level.

    Records and counts are partitions of the same ``VersionedTable``, so a record is deleted and counted in
    one atomic commit, and an interrupted run is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(
            spark, path, f"{SCHEMAS['log_records']}, log_date date, n long", "section"
        )

    def records(self) -> DataFrame:
        """Return the retained records."""
        return self.table.read(self._sections(_RECORDS)).drop("n")

    def summary(self) -> DataFrame:
        """Return the count ``n`` of expired records per log_date, host and level."""
        return self.table.read(self._sections(_SUMMARY)).select(*_SUMMARY_KEYS, "n")

    def load(self, records: DataFrame) -> None:
        """Insert records, deduplicating on ``record_id``. Reloading an expired record would count it twice."""
        staged = records.withColumns(
            {"log_date": F.col("ts").cast("date"), "n": F.lit(1).cast("long")}
        )
        if self._sections(_RECORDS):
            affected_partitions = [
                row[0]
                for row in staged.select(_partition_key(_RECORDS)).distinct().collect()
            ]
            staged = staged.unionByName(self.table.read(affected_partitions))
        self.table.commit(
            staged.dropDuplicates(["record_id"]).withColumn(
                "section", _partition_key(_RECORDS)
            )
        )

    def expire(
        self, cutoff: date, kept_levels: Sequence[str] = RETAINED_LEVELS
    ) -> None:
        """Replace records dated before ``cutoff`` with summary counts.

        Records in ``kept_levels`` or without a timestamp are retained. Only days with records to expire are rewritten.
        """
        should_expire = ~F.coalesce(F.col("level").isin(*kept_levels), F.lit(False))
        old = self.table.read(
            name
            for name in self._sections(_RECORDS)
            if _RECORDS < name < f"{_RECORDS}-{cutoff}"
        )
        days = [
            row.log_date
            for row in old.filter(should_expire).select("log_date").distinct().collect()
        ]
        if not days:
            return
        partitions = [f"{kind}-{day}" for kind in (_RECORDS, _SUMMARY) for day in days]
        rows = self.table.read(partitions)
        should_aggregate = should_expire | F.col("record_id").isNull()
        retained = rows.filter(~should_aggregate).withColumn(
            "section", _partition_key(_RECORDS)
        )
        counts = (
            rows.filter(should_aggregate)
            .groupBy(*_SUMMARY_KEYS)
            .agg(F.sum("n").alias("n"))
        )
        summary = counts.withColumn("section", _partition_key(_SUMMARY))
        self.table.commit(
            retained.unionByName(summary, allowMissingColumns=True),
            replacing=partitions,
        )

    def _sections(self, kind: str) -> list[str]:
        return [name for name in self.table.folders() if name.startswith(kind)]


def _partition_key(kind: str) -> Column:
    """Build the partition key. Records without a timestamp go to a separate partition."""
    return F.concat_ws("-", F.lit(kind), "log_date")
