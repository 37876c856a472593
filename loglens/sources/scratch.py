"""Materialize intermediate results on shared storage, so that they survive executor loss."""

import tempfile
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession

from loglens.sources.files import FileSystemClient

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the scratch root for the lifetime of the application."""
    return FileSystemClient(spark).new_temporary_folder(
        get_scratch_root(spark), f"loglens-{purpose}"
    )


def scratch_folder(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Return a context manager that creates an empty directory under the scratch root and deletes it on exit."""
    return FileSystemClient(spark).temporary_folder(
        get_scratch_root(spark), f"loglens-{purpose}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitioning and row order."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(create_scratch_folder(spark, "checkpoints"))
    return df.checkpoint()


def materialize_scratch_table(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table.

    Unlike a checkpoint, the result supports column pruning and gives the optimizer accurate size statistics.
    """
    return _write_table(df, create_scratch_folder(df.sparkSession, purpose))


class RollingScratchTable:
    """Scratch storage for an iterative computation. Each write deletes the previous table once it completes."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._files = FileSystemClient(spark)
        self._root = get_scratch_root(spark)
        self._prefix = f"loglens-{purpose}"
        self._latest: str | None = None

    def write(self, df: DataFrame, agg_expr: Column) -> tuple[DataFrame, object]:
        """Materialize ``df`` and return the resulting table and the value of ``agg_expr`` over it."""
        previous, self._latest = self._latest, self._files.new_temporary_folder(
            self._root, self._prefix
        )
        table = _write_table(df, self._latest)
        if previous:
            self._files.remove_temporary_folder(previous)
        return table, table.agg(agg_expr).first()[0]


def _write_table(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/table")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/table")
