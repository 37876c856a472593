"""Crash-safe tables that persist between job runs.

Every write goes to a new directory. Nothing is overwritten or deleted.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.operators.skew import prefilter_by_keys
from loglens.sources.files import FileSystemClient
from loglens.sources.tables import create_empty_df

Day = date | str


def get_distinct_days(df: DataFrame) -> list[str]:
    """Return the distinct ``log_date`` partition values in ``df`` as sorted strings."""
    days = df.select(F.col("log_date").cast("string")).distinct()
    return sorted(row.log_date for row in days.collect())


def log_date_in(days: Iterable[Day]) -> Column:
    """Return a predicate for ``log_date`` being in ``days``. Enables partition pruning on a partitioned table."""
    return F.col("log_date").cast("string").isin([*map(str, days)])


class AppendOnlyTable:
    """An append-only Parquet table that deduplicates rows by key.

    An interrupted append leaves only complete files, so a retry inserts just the missing rows.
    Any Parquet reader can open the table. If the schema has a ``log_date``, the table is
    partitioned by it, and an append lists and reads only the affected partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        self.path = path
        self._spark = spark
        self._files = FileSystemClient(spark)
        self._schema = StructType.fromDDL(schema)
        self._key = list(key)
        self._partition_by = ["log_date"] if "log_date" in self._schema.names else []

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for ``days``."""
        folders = (
            [self.path]
            if days is None
            else [f"{self.path}/log_date={day}" for day in days]
        )
        if not (
            existing_folders := [
                folder for folder in folders if self._files.exists(folder)
            ]
        ):
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self.path)
        return reader.parquet(*existing_folders).select(self._schema.names)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return one row of ``df`` per key not yet in the table. Rows that share a key must be identical."""
        deduplicated_df = df.select(self._schema.names).dropDuplicates(self._key)
        if not self._files.exists(self.path):
            return deduplicated_df
        return deduplicated_df.join(self._stored_near(df), self._key, "left_anti")

    def append(self, df: DataFrame) -> None:
        """Deduplicate ``df`` and append the rows whose keys are not yet in the table."""
        load_dir = f"load={uuid.uuid4()}"
        writer = self.unseen(df).write.partitionBy(self._partition_by)
        if not self._partition_by:
            writer.parquet(f"{self.path}/{load_dir}")
            return
        with self._files.temporary_folder(self.path, "_append") as staging:
            writer.parquet(f"{staging}/days")
            for day in self._files.names_in(f"{staging}/days"):
                if day.startswith("log_date="):
                    self._files.rename(
                        f"{staging}/days/{day}", f"{self.path}/{day}/{load_dir}"
                    )

    def _stored_near(self, df: DataFrame) -> DataFrame:
        """Return stored rows that may share a key with ``df``, pruning other partitions and key ranges."""
        leading_key = F.col(self._key[0])
        days = (
            F.collect_set(F.col("log_date").cast("string"))
            if self._partition_by
            else F.lit(None)
        )
        affected_days, min_key, max_key = df.agg(
            days, F.min(leading_key), F.max(leading_key)
        ).first()
        return prefilter_by_keys(
            self.read(affected_days).filter(leading_key.between(min_key, max_key)),
            df.select(self._key),
        )


class BatchTable:
    """A Parquet table of numbered batches, each written atomically."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.path = path
        self._spark = spark
        self._files = FileSystemClient(spark)
        self._schema = schema

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        names = self._files.names_in(self.path)
        return max(
            (
                int(name.removeprefix("batch="))
                for name in names
                if name.startswith("batch=")
            ),
            default=-1,
        )

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read all batches, or only ``batch_id``."""
        if self.last_batch() < 0:
            return create_empty_df(self._spark, self._schema)
        folder = self.path if batch_id is None else f"{self.path}/batch={batch_id}"
        return self._spark.read.schema(self._schema).parquet(folder).drop("batch")

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as ``batch_id``, unless that batch already exists."""
        folder = f"{self.path}/batch={batch_id}"
        if not self._files.exists(folder):
            with self._files.publishing(folder) as staging_path:
                df.write.parquet(staging_path)


class VersionedTable:
    """A table whose commits replace multiple partitions atomically.

    A commit writes new directories and then one small manifest that maps each partition to its current
    directory. Readers use the latest manifest, so they never see a partial commit. A table without
    ``partition_by`` has a single partition and is replaced in full. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.path = path
        self._spark = spark
        self._files = FileSystemClient(spark)
        self._schema = StructType.fromDDL(schema)
        self._partition_by = partition_by
        self._format = file_format

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        names = self._files.names_in(f"{self.path}/versions")
        return max(
            (int(name.removesuffix(".json")) for name in names if name[0].isdigit()),
            default=-1,
        )

    def folders(self) -> dict[str, str]:
        """Map each partition value, as a string, to its current directory."""
        return {
            value: f"{self.path}/{folder}" for value, folder in self._manifest().items()
        }

    def superseded_folders(self) -> list[str]:
        """List directories unused by the latest version. A retention job may delete them while no writer is active."""
        in_use = {folder.split("/")[1] for folder in self._manifest().values()}
        return [
            f"{self.path}/data/{name}"
            for name in self._files.names_in(f"{self.path}/data")
            if name not in in_use
        ]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the latest version, optionally limited to ``partitions``."""
        folders = self.folders()
        selected = (
            folders.keys()
            if partitions is None
            else folders.keys() & set(map(str, partitions))
        )
        if not selected:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).load(
            [folders[value] for value in sorted(selected)], self._format
        )

    def commit(
        self,
        df: DataFrame,
        version: int | None = None,
        order: Sequence[str] = (),
        replacing: Iterable[object] = (),
    ) -> None:
        """Replace the partitions present in ``df`` and leave the others unchanged.

        Args:
            df: the new data, with the table's columns and the ``partition_by`` column.
            version: the version to commit, by default the next one. Callers that pass a batch ID
                can use ``version()`` to check whether a batch has been committed.
            order: columns to sort each file by.
            replacing: partitions to drop even if ``df`` has no rows for them.
        """
        data_dir = f"data/{uuid.uuid4().hex}"
        partition_value = (
            F.col(self._partition_by).cast("string")
            if self._partition_by
            else F.lit("all")
        )
        sorted_df = df.withColumn("part", partition_value).sortWithinPartitions(
            "part", *order
        )
        writer = sorted_df.select("part", *self._schema.names).write.partitionBy("part")
        writer.save(f"{self.path}/{data_dir}", self._format)

        manifest = self._manifest() if self._partition_by else {}
        for partition in replacing:
            manifest.pop(str(partition), None)
        for name in self._files.names_in(f"{self.path}/{data_dir}"):
            if name.startswith("part="):
                manifest[name.removeprefix("part=")] = f"{data_dir}/{name}"
        new_version = self.version() + 1 if version is None else version
        with self._files.publishing(self._manifest_path(new_version)) as staging_path:
            self._files.write_text(staging_path, json.dumps(manifest, indent=1))

    def _manifest(self) -> dict[str, str]:
        version = self.version()
        return (
            json.loads(self._files.read_text(self._manifest_path(version)))
            if version >= 0
            else {}
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:012d}.json"
