"""Base classes for streaming jobs.

Logs can arrive days late and must still be counted, so no job drops rows at a watermark. Jobs with low-cardinality
keys use Spark's state store. Jobs whose key space grows over time do not: they write each micro-batch
to persisted tables and read back only the stored rows relevant to it.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loglens.sources.stored import VersionedTable

# Number of state store partitions, fixed on a report's first run and capped at the session's shuffle partitions.
STATE_PARTITIONS_SETTING = "spark.loglens.statePartitions"
DEFAULT_STATE_PARTITIONS = 8
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A job that maintains a result under ``path``. Restarting on the same path resumes from its checkpoint."""

    # Disable for jobs that pass nearly every row to ``store``, where rereading a batch is cheaper than caching it.
    caches_batches = True

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformation whose output is passed to ``store`` in micro-batches."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the result. Must be idempotent, since Spark replays an interrupted batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result. Safe to read at any time, including from another application."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if omitted."""
        store = self._store_cached if self.caches_batches else self.store
        writer = (
            self._in_session(self.transform(stream))
            .writeStream.outputMode("update")
            .foreachBatch(store)
        )
        triggered_writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return triggered_writer.start(checkpointLocation=f"{self.path}/checkpoint")

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _in_session(self, df: DataFrame) -> DataFrame:
        return df

    def _store_cached(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            # Evaluate a replayed batch even if it is already stored, or the state store falls behind.
            batch.write.format("noop").mode("append").save()
            self.store(batch, batch_id)
        finally:
            batch.unpersist()


class StatefulReport(StreamJob):
    """A low-cardinality streaming aggregation whose changed rows are upserted into ``table`` after each batch."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        super().__init__(spark, path)
        self.table = VersionedTable(spark, f"{path}/report", schema)
        self._key = list(key)

    def finish(self, aggregates: DataFrame) -> DataFrame:
        """Convert the current aggregates for all keys into the rows to publish."""
        return aggregates

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.version() < batch_id:
            unchanged_df = (
                self.table.read()
                .select(batch.columns)
                .join(batch, self._key, "left_anti")
            )
            self.table.commit(self.finish(unchanged_df.unionByName(batch)), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()

    def _in_session(self, df: DataFrame) -> DataFrame:
        """Move the stream to a dedicated session with few shuffle partitions, since each opens a state store."""
        parent_conf = self.spark.conf
        stream_session = self.spark.newSession()
        for key, value in parent_conf.getAll.items():
            if stream_session.conf.isModifiable(key):
                stream_session.conf.set(key, value)
        n_partitions = parent_conf.get(
            STATE_PARTITIONS_SETTING, str(DEFAULT_STATE_PARTITIONS)
        )
        stream_session.conf.set(
            _SHUFFLE_PARTITIONS,
            min(int(n_partitions), int(parent_conf.get(_SHUFFLE_PARTITIONS))),
        )
        view = f"stream_{uuid.uuid4().hex}"
        df.createGlobalTempView(view)
        try:
            return stream_session.readStream.table(
                f"{parent_conf.get('spark.sql.globalTempDatabase')}.{view}"
            )
        finally:
            stream_session.catalog.dropGlobalTempView(view)
