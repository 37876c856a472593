"""Read and write logs as directories of text shards.

A shard is a single file or, where that is not feasible, a ``source_file=NAME`` directory of part files
ordered by name. The readers treat such a directory as one file called NAME.
"""

import posixpath
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.clock import from_epoch_us
from loglens.functions.columns import div, is_full_match
from loglens.functions.shard_names import (
    is_marker_file,
    shard_date,
    shard_name,
    shard_number,
)
from loglens.operators.lines import format_log_lines
from loglens.operators.ordering import BLOCK, PLACE, OrderedGroups
from loglens.operators.skew import find_hot_keys
from loglens.settings import SHARD_BYTES
from loglens.sources.files import FileSystemClient
from loglens.sources.scratch import materialize_scratch_table
from loglens.sources.tables import STREAM_OPTIONS
from loglens.sources.text_files import write_text_files

FILES_PER_LOAD = 100_000

_BYTE_ORDER_MARK = "\ufeff"
# Directory names have no dot and file names end in .log, so the two can never collide.
_SAFE_PATH = r"(?:[A-Za-z0-9][\w-]*/)*[A-Za-z0-9][\w.-]*\.log"


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, a directory (recursively) or a glob into one row per line.

    Skips files whose names start with a dot or an underscore, and strips a byte-order mark (BOM) at the
    start of a file. Columns: ``source_file``, the path relative to the directory; its ``log_date`` and ``shard``
    number, null unless the name contains a date; and the raw ``line``.
    """
    lines = _read_text_files(spark, path).select(
        _source_file(spark, path), F.col("value").alias("line")
    )
    name = F.col("source_file")
    return lines.select(
        name,
        shard_date(name).alias("log_date"),
        shard_number(name).alias("shard"),
        "line",
    )


def read_numbered_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read text shards as a ``log_lines`` table: source_file, 1-based line_no, host and line.

    The host is the file's top-level directory, or null. Numbering requires a shuffle, which ``read_logs`` avoids.
    The splits of a large file are numbered in parallel and then offset by the number of preceding lines.
    """
    return _add_line_numbers(_read_text_files(spark, path), path)


def read_new_shards(
    spark: SparkSession, path: str, known_df: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the listing and numbered lines of shards not in ``known_df``, in batches. Only new shards are opened.

    ``known_df`` must have ``source_file``. If it also has ``size_bytes``, a shard whose size changed counts as new.
    """
    files = _list_files(spark, path).select(
        _source_file(spark, path), "length", F.col("_metadata.file_path").alias("uri")
    )
    shards = files.groupBy("source_file").agg(
        F.sum("length").alias("size_bytes"), F.collect_list("uri").alias("uris")
    )
    new_shards = materialize_scratch_table(
        shards.join(known_df, known_df.columns, "anti"), "new-shards"
    )
    for batch in batched(new_shards.toLocalIterator(), FILES_PER_LOAD):
        listing = pa.table(
            {
                name: [shard[name] for shard in batch]
                for name in ("source_file", "size_bytes")
            }
        )
        is_new = F.col("_metadata.file_path").isin(
            [uri for shard in batch for uri in shard.uris]
        )
        yield spark.createDataFrame(listing), _add_line_numbers(
            _read_text_files(spark, path).filter(is_new), path
        )


def _add_line_numbers(text_df: DataFrame, path: str) -> DataFrame:
    splits = text_df.select(
        _source_file(text_df.sparkSession, path),
        F.col("value").alias("line"),
        F.struct("_metadata.file_name", "_metadata.file_block_start").alias(BLOCK),
        F.monotonically_increasing_id().alias(PLACE),
    )
    host = F.when(
        F.col("source_file").contains("/"), F.substring_index("source_file", "/", 1)
    )
    numbered_df = OrderedGroups(splits, ["source_file"]).with_position("line_no")
    return numbered_df.select("source_file", "line_no", host.alias("host"), "line")


def list_shards(spark: SparkSession, path: str) -> DataFrame:
    """List non-empty shards as a ``shard_files`` table, with their modification time in UTC as ``arrived_at``."""
    arrived_at = from_epoch_us(F.unix_micros("modificationTime")).alias("arrived_at")
    return _list_files(spark, path).select(
        _source_file(spark, path), F.col("length").alias("size_bytes"), arrived_at
    )


def stream_logs(spark: SparkSession, path: str) -> DataFrame:
    """Stream each ``line`` of the shards added to a directory. Shards must be added atomically."""
    reader = spark.readStream.options(**STREAM_OPTIONS)
    return _exclude_marker_files(reader.text(path, recursiveFileLookup=True)).select(
        F.col("value").alias("line")
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as text shards using the existing partitioning, without a shuffle."""
    # Readers strip a BOM at the start of a file, so prepend another if the first line starts with one.
    is_first_row = F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("long"), 33
    )
    escaped = F.when(
        is_first_row & F.col("line").startswith(_BYTE_ORDER_MARK),
        F.concat(F.lit(_BYTE_ORDER_MARK), "line"),
    )
    lines.select(escaped.otherwise(F.col("line"))).write.text(path)


def restore_shards(lines: DataFrame, path: str) -> None:
    """Write a ``log_lines`` table back as one shard per ``source_file``, in ``line_no`` order.

    A shard with many millions of lines is written as part files by multiple tasks. Part files are also used when
    the name is not a safe path, such as one that readers would skip or that escapes the output directory.
    """
    name = F.col("source_file")
    large_files = find_hot_keys(lines, "source_file")
    small_df = lines.join(large_files, "source_file", "left_anti").repartition(name)
    small_df = small_df.withColumn("_in_parts", ~is_full_match(name, _SAFE_PATH))
    large_df = lines.join(large_files, "source_file", "left_semi").withColumn(
        "_origin", F.spark_partition_id()
    )
    large_df = (
        large_df.repartitionByRange(name, "line_no", "_origin")
        .drop("_origin")
        .withColumn("_in_parts", F.lit(True))
    )
    write_text_files(
        small_df.unionByName(large_df), path, ["line_no"], in_parts=F.col("_in_parts")
    )


def write_log_shards(
    records: DataFrame,
    path: str,
    max_bytes: int = SHARD_BYTES,
    layout: str = "long",
    series: str = "app",
) -> DataFrame:
    """Write records with a non-null ``ts`` as shards that roll over daily and at ``max_bytes``.

    Each day's records are sorted by ts and record_id. A record is assigned to the shard containing its first
    byte, so records are never split. The text is shuffled twice: to sort it, and to partition it by file.
    Returns the written rows: record_id, log_date, line, n_bytes, bytes_before (offset within the day), and shard.
    """
    FileSystemClient(records.sparkSession).require_absent(path)
    # Duplicate records share a sort key; the input partition ID breaks ties so the sort can distribute them.
    lines = format_lines_with_size(records, layout).withColumn(
        "_origin", F.spark_partition_id()
    )
    daily_groups = OrderedGroups.by_sorting(
        lines, ["log_date"], ["ts", "record_id", "_origin"]
    )
    offsets_df = daily_groups.with_total_in_place(
        "bytes_before", F.col("n_bytes")
    ).drop("ts", "_origin")
    sharded_df = assign_shards(offsets_df, max_bytes, series)
    write_text_files(sharded_df.repartition("source_file"), path, ["bytes_before"])
    return sharded_df


def format_lines_with_size(records: DataFrame, layout: str) -> DataFrame:
    """Return record_id, ts, log_date, line and its on-disk size ``n_bytes`` for each record with a timestamp."""
    lines = format_log_lines(records.filter(F.col("ts").isNotNull()), layout)
    n_bytes = (F.octet_length("line") + 1).alias("n_bytes")
    return lines.select(
        "record_id", "ts", F.col("ts").cast("date").alias("log_date"), "line", n_bytes
    )


def assign_shards(
    offsets_df: DataFrame, max_bytes: int, series: str = "app"
) -> DataFrame:
    """Add ``shard`` and ``source_file`` based on ``log_date`` and ``bytes_before``, the offset within that day."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be at least 1")
    sharded_df = offsets_df.withColumn("shard", div(F.col("bytes_before"), max_bytes))
    return sharded_df.withColumn(
        "source_file", shard_name(series, F.col("log_date"), F.col("shard"))
    )


def _read_text_files(spark: SparkSession, path: str) -> DataFrame:
    return _exclude_marker_files(spark.read.text(path, recursiveFileLookup=True))


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    return _exclude_marker_files(
        spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    )


def _exclude_marker_files(files: DataFrame) -> DataFrame:
    """Filter out marker files. Spark skips most of them, but treats a name like ``_run=3`` as a partition."""
    return files.filter(~is_marker_file(F.col("_metadata.file_name")))


def _source_file(spark: SparkSession, path: str) -> Column:
    """Return each row's file path relative to the deepest wildcard-free directory in ``path``."""
    fs = FileSystemClient(spark)
    root = (
        path
        if fs.is_folder(path)
        else posixpath.dirname(re.split(r"[*?\[{]", path)[0]) or "."
    )
    uri = F.col("_metadata.file_path")
    n_slashes = F.when(uri.contains("://"), 3).otherwise(1) + fs.depth(root)
    root_uri = F.call_function("substring_index", uri, F.lit("/"), n_slashes)
    rel_path = _percent_decode(F.substr(uri, F.octet_length(root_uri) + 2))
    partition_value = _percent_decode(
        F.regexp_extract(rel_path, "^source_file=([^/]*)", 1)
    )
    return (
        F.when(rel_path.startswith("source_file="), partition_value)
        .otherwise(rel_path)
        .alias("source_file")
    )


def _percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, preserving literal plus signs."""
    return F.when(
        text.contains("%"), F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    ).otherwise(text)
