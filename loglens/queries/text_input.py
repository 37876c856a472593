"""Helpers that export ``log_lines`` as text for queries whose jobs read shards."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from loglens.sources.scratch import create_scratch_folder, scratch_folder
from loglens.sources.shards import restore_shards, write_lines
from loglens.sources.tables import read_table


@contextmanager
def text_shards(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Write ``log_lines`` as text shards to a scratch folder and yield their path. The folder is removed on exit."""
    with scratch_folder(spark, "shards") as folder:
        write_lines(read_table(spark, data_dir, "log_lines"), f"{folder}/logs")
        yield f"{folder}/logs"


def restore_log_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the shards in ``log_lines`` to a scratch folder under their original names and return the path."""
    path = f"{create_scratch_folder(spark, 'shards')}/logs"
    restore_shards(read_table(spark, data_dir, "log_lines"), path)
    return path
