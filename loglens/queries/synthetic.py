"""Queries that sample levels, inject pattern instances and generate synthetic logs, all with the default seed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import synth
from loglens.plans.shards import generate_logs, generate_runs
from loglens.sources.scratch import create_scratch_folder
from loglens.sources.tables import read_table

# Five seconds before midnight, so that even a short log rolls over to a second day.
GENERATOR_START = datetime(2025, 3, 3, 23, 59, 55)


def generate_log_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many synthetic records as ``log_records`` has, write them to rotated text shards and return them."""
    count = read_table(spark, data_dir, "log_records").count()
    lines = generate_logs(
        spark,
        f"{create_scratch_folder(spark, 'generated')}/logs",
        count,
        GENERATOR_START,
    )
    return lines.select("record_id", "log_date", "shard", "line")


def assign_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible random value and log level to each row of ``events``."""
    return synth.assign_levels(read_table(spark, data_dir, "events"), ["event_id"])


def inject_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject an instance of the designated pattern into 7% of the messages in ``log_records``."""
    injected = synth.inject_pattern(
        read_table(spark, data_dir, "log_records"), "message", ["record_id"]
    )
    return injected.select("record_id", "instance", "message")


def synthesize_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate records for every valid run in ``synth_settings``. Rejected runs are written to a scratch folder."""
    runs = read_table(spark, data_dir, "synth_settings")
    return generate_runs(runs, f"{create_scratch_folder(spark, 'runs')}/rejected")


def rejected_synth_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid runs in ``synth_settings`` with their rejection reasons."""
    return synth.get_rejected_runs(read_table(spark, data_dir, "synth_settings"))


REJECTED_SYNTH_RUNS_SQL = """
SELECT run_id, CASE WHEN time_period_ms < 0 THEN 'negative time period' ELSE 'max_string below 1' END AS reason
FROM synth_settings WHERE time_period_ms < 0 OR max_string < 1
"""
