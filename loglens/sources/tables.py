"""Input tables. Each is a Parquet file or directory named ``<name>.parquet`` in a common data directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Process a backlog in 256 GB micro-batches and effectively disable the file age limit: by default Spark skips
# files modified more than a week before the newest one.
STREAM_OPTIONS = {"maxBytesPerTrigger": 256 * 2**30, "maxFileAge": "36500d"}

SCHEMAS = {
    "log_lines": "source_file string, line_no long, host string, line string",
    "shard_files": "source_file string, size_bytes long, arrived_at timestamp_ntz",
    "log_records": (
        "record_id long, ts timestamp_ntz, host string, thread string, level string, logger string, "
        "message string, received_at timestamp_ntz"
    ),
    "incidents": "incident_id long, host string, opened_at timestamp_ntz, closed_at timestamp_ntz, cause string",
    "report_runs": "report_id long, kind string, host string, log_date date, saved_at timestamp_ntz, finished boolean",
    "report_lines": "report_id long, line_no long, line string",
    "synth_settings": (
        "run_id long, start_ts timestamp_ntz, max_count int, duration_minutes int, time_period_ms int, "
        "min_string int, max_string int, frequency double"
    ),
    "time_intervals": "interval_id long, list_name string, start_time string, end_time string",
    "search_patterns": "pattern_id long, title string, regex string",
    "events": "event_id long",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream that picks up new Parquet files."""
    # A streaming source rejects the path of a single file, but accepts a glob that matches only that path.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir))
    reader = spark.readStream.schema(SCHEMAS[name]).options(**STREAM_OPTIONS)
    return reader.parquet(f"{escaped_dir}/{name}[.]parquet")


def read_interval_list(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """Read the ``time_intervals`` rows for ``list_name``."""
    return read_table(spark, data_dir, "time_intervals").filter(
        F.col("list_name") == list_name
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )
