"""Jobs that generate, import, export and archive logs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.columns import with_pushdown_barrier
from loglens.functions.shard_names import shard_date
from loglens.functions.tokens import parse_line_time
from loglens.operators.lines import (
    LINE_KEY,
    filter_dated_lines,
    deduplicate_lines,
    format_log_lines,
    split_duplicate_heavy_lines,
)
from loglens.operators.ordering import BLOCK_BITS, PLACE, OrderedGroups
from loglens.operators.synth import (
    RecordDraws,
    generate_record_ids,
    get_rejected_runs,
    synthesize_runs,
)
from loglens.settings import DEFAULT_GENERATOR_SETTINGS, SHARD_BYTES, GeneratorSettings
from loglens.sources.files import FileSystemClient
from loglens.sources.scratch import checkpoint
from loglens.sources.shards import (
    list_shards,
    format_lines_with_size,
    read_numbered_logs,
    assign_shards,
    write_log_shards,
)
from loglens.sources.stored import AppendOnlyTable, VersionedTable
from loglens.sources.text_files import write_text_files


def generate_logs(
    spark: SparkSession,
    output: str,
    count: int,
    start: datetime,
    settings: GeneratorSettings = DEFAULT_GENERATOR_SETTINGS,
    max_bytes: int = SHARD_BYTES,
    layout: str = "long",
) -> DataFrame:
    """Write ``count`` synthetic lines as shards that the reports can read, and return the lines.

    Shard assignment needs only the line lengths, so the text is generated last and never shuffled.
    """
    FileSystemClient(spark).require_absent(output)
    generator = RecordDraws.of_log(start, settings)
    lengths = format_lines_with_size(
        generator.add_to(generate_record_ids(spark, count), blank=True), layout
    )
    by_day = OrderedGroups.as_sorted(lengths.drop("ts", "line"), ["log_date"])
    sharded = assign_shards(
        by_day.with_total_in_place("bytes_before", F.col("n_bytes")), max_bytes
    )
    by_file = sharded.repartition(max(by_day.n_sorted_blocks, 1), "source_file")
    lines = format_log_lines(generator.add_to(by_file), layout).select(
        *sharded.columns, "line"
    )
    write_text_files(lines, output, ["bytes_before"])
    return lines


def generate_runs(
    runs: DataFrame,
    rejected_path: str,
    settings: GeneratorSettings = DEFAULT_GENERATOR_SETTINGS,
) -> DataFrame:
    """Generate records for the valid run configurations, and write rejected ones to Parquet with the reason."""
    get_rejected_runs(runs).write.parquet(rejected_path)
    return synthesize_runs(runs, settings)


def import_logs(spark: SparkSession, source: str, data_dir: str) -> None:
    """Import text shards into the ``log_lines`` and ``shard_files`` tables used by the built-in queries."""
    list_shards(spark, source).write.parquet(f"{data_dir}/shard_files.parquet")
    read_numbered_logs(spark, source).write.parquet(f"{data_dir}/log_lines.parquet")


def export_records(
    records: DataFrame, output: str, max_bytes: int = SHARD_BYTES, layout: str = "long"
) -> DataFrame:
    """Write records as shards and return one row per shard, with its size and its first and last record IDs.

    Records without a timestamp cannot be assigned to a shard. They are written as Parquet to ``output/_untimed``,
    which shard readers skip. Both are published to ``output`` atomically.
    """
    with FileSystemClient(records.sparkSession).publishing(output) as staging:
        lines = write_log_shards(records, staging, max_bytes, layout)
        records.filter(F.col("ts").isNull()).write.parquet(f"{staging}/_untimed")
    shard_stats = lines.groupBy("log_date", "shard").agg(
        F.count("*").alias("n_records"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min_by("record_id", "bytes_before").alias("first_record_id"),
        F.max_by("record_id", "bytes_before").alias("last_record_id"),
    )
    return checkpoint(shard_stats)


class DailyArchive:
    """An archive that compacts each day's shards into a few large text files sorted by time.

    ``days.folders()`` lists each day's directory, whose files are ordered by name. ``undated`` stores
    lines from files without a date in their name.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.days = VersionedTable(
            spark, f"{path}/days", "line string", "log_date", file_format="text"
        )
        self.undated = AppendOnlyTable(
            spark,
            f"{path}/undated",
            "source_file string, line_no long, line string",
            ["source_file", "line_no"],
        )

    def load(self, lines: DataFrame) -> DataFrame:
        """Overwrite the date partitions present in ``lines``, and return each line's ``position`` within its day.

        Missing timestamps are forward-filled within each file for sorting, defaulting to midnight.
        This keeps a stack trace directly after the log line it belongs to.

        ``lines`` is read several times, so persist it first if it is expensive to compute.
        """
        self.undated.append(lines.filter(shard_date(F.col("source_file")).isNull()))
        order = ["sort_us", "source_file", "line_no"]
        by_day = OrderedGroups.by_sorting(
            filter_dated_lines(_with_sort_time(lines)),
            ["log_date"],
            order,
            distinct=True,
        )
        self.days.commit(by_day.rows, order=[PLACE])
        return by_day.with_position(few_groups=True).select(
            "log_date", "position", *order
        )


def _with_sort_time(lines: DataFrame) -> DataFrame:
    """Add ``sort_us``, dropping lines with a null file name or line number. Duplicates may remain.

    Timestamped lines can be sorted as read, so the forward fill shuffles only their timestamps, not their text.
    Heavily duplicated lines are deduplicated first, since a sort would send all duplicates to one task.
    They are then shuffled with their text, like lines without a timestamp.
    """
    line, sort_us = F.col("line"), F.col("sort_us")
    skewed, non_skewed = split_duplicate_heavy_lines(
        lines.select(*LINE_KEY, "line").dropna(subset=LINE_KEY)
    )
    parsed = non_skewed.withColumn(
        "sort_us", with_pushdown_barrier(parse_line_time(line))
    )
    fill_input = parsed.withColumn("line", F.when(sort_us.isNull(), line)).unionByName(
        deduplicate_lines(skewed, "line"), allowMissingColumns=True
    )

    # The blocks and their carry-over values share this shuffle. Its rows compress so well that partitions coalesced
    # by size would need more memory than the full-text ones, so pin the partition count to the session setting.
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_block = fill_input.repartition(
        n_partitions, "source_file", F.shiftright("line_no", BLOCK_BITS)
    )
    line_time = F.coalesce(sort_us, parse_line_time(line))
    latest = OrderedGroups.by_number(by_block, ["source_file"], "line_no").with_latest(
        "latest_us", line_time
    )
    filled = latest.filter(sort_us.isNull()).withColumn(
        "sort_us", F.coalesce(line_time, "latest_us", F.lit(0))
    )
    return parsed.filter(sort_us.isNotNull()).unionByName(filled.drop("latest_us"))
