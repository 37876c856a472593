"""Write large numbers of text files whose names are derived from their rows."""

import codecs
import itertools
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.sources.files import SUCCESS_MARKER, FileSystemClient

Batches = Iterator[pa.RecordBatch]

# File systems that tasks can access through Arrow without credentials from the Spark configuration.
ARROW_SCHEMES = ("file", "hdfs")
RENAME_THREADS = 32


def write_text_files(
    df: DataFrame, path: str, sort_cols: Sequence[str], in_parts: Column | None = None
) -> None:
    """Write each row's ``line``, sorted by ``sort_cols``, to its ``source_file`` in the new directory ``path``.

    All rows of a file must be in one partition unless ``in_parts`` is true, in which case the file NAME
    becomes a ``source_file=NAME`` directory with one part file per partition. The output is published only
    after all files are complete, and has the same layout on every file system.

    Spark's built-in writer cannot set file names, so its output has to be renamed afterwards. On file systems
    that Arrow can access, tasks avoid that step by writing the files directly. They write to a hidden temporary
    file first, so a retried task only replaces a complete file with identical content.
    """
    fs = FileSystemClient(df.sparkSession)
    sorted_df = df.sortWithinPartitions("source_file", *sort_cols)
    if in_parts is not None:
        escaped = _percent_encode(F.col("source_file"))
        part_path = F.concat(
            F.lit("source_file="),
            escaped,
            F.lit("/part-"),
            F.lpad(F.spark_partition_id(), 9, "0"),
        )
        sorted_df = sorted_df.withColumn(
            "source_file", F.when(in_parts, part_path).otherwise(F.col("source_file"))
        )
    with fs.publishing(path) as staging_path:
        uri = fs.uri(staging_path)
        if urlsplit(uri).scheme in ARROW_SCHEMES:
            write_df = sorted_df.select("source_file", "line").mapInArrow(
                _partition_writer(uri), "unused int"
            )
            write_df.write.format("noop").mode("append").save()
        else:
            _write_and_rename(
                fs,
                sorted_df.sortWithinPartitions("source_file", *sort_cols),
                staging_path,
            )
        fs.write_text(f"{staging_path}/{SUCCESS_MARKER}", "")


def _write_and_rename(fs: FileSystemClient, sorted_df: DataFrame, path: str) -> None:
    with fs.temporary_folder(path, "_parts") as staging:

        def rename_part_file(folder: str) -> None:
            (part,) = (
                name
                for name in fs.names_in(f"{staging}/files/{folder}")
                if name.startswith("part-")
            )
            fs.rename(
                f"{staging}/files/{folder}/{part}",
                f"{path}/{unquote(folder.removeprefix('source_file='))}",
            )

        sorted_df.select("source_file", "line").write.partitionBy("source_file").text(
            f"{staging}/files"
        )
        with ThreadPoolExecutor(RENAME_THREADS) as pool:
            list(
                pool.map(
                    rename_part_file,
                    (name for name in fs.names_in(f"{staging}/files") if "=" in name),
                )
            )


def _percent_encode(name: Column) -> Column:
    """Percent-encode a name, including underscores, since readers skip directories ending in ``._COPYING_``."""
    return F.replace(
        F.replace(F.url_encode(name), F.lit("+"), F.lit("%20")),
        F.lit("_"),
        F.lit("%5F"),
    )


def _partition_writer(uri: str) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` writer. It does not reference this package, so executors need not install it."""

    def write_partition(batches: Batches) -> Batches:
        def iter_chunks() -> Iterator[tuple[str, bytes]]:
            for batch in batches:
                runs = pc.run_end_encode(batch["source_file"])
                lists = pa.ListArray.from_arrays(
                    [0, *runs.run_ends.to_pylist()], batch["line"].cast(pa.binary())
                )
                yield from zip(
                    runs.values.to_pylist(),
                    pc.binary_join(lists, b"\n").to_pylist(),
                    strict=True,
                )

        fs, root = FileSystem.from_uri(uri)
        for name, chunks in itertools.groupby(
            iter_chunks(), key=lambda chunk: chunk[0]
        ):
            folder = f"{root}/{name}".rpartition("/")[0]
            staging_path = f"{folder}/.draft-{uuid.uuid4().hex}"
            fs.create_dir(folder)
            with fs.open_output_stream(staging_path, compression=None) as stream:
                for index, (_, text) in enumerate(chunks):
                    if index == 0 and text.startswith(codecs.BOM_UTF8):
                        stream.write(
                            codecs.BOM_UTF8
                        )  # Readers strip one BOM; add another to preserve the original.
                    stream.write(text + b"\n")
            fs.move(staging_path, f"{root}/{name}")
        return iter(())

    return write_partition
