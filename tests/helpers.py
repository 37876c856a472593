"""Small helpers for building inputs and comparing results."""

import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loglens.sources.tables import SCHEMAS

# Mimic query plans for large inputs: disable AQE partition coalescing and automatic broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow to avoid the Python workers that a list would require."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_lines_df(spark, lines):
    return create_df(spark, [(line,) for line in lines], "line string")


def collect_tuples(df, *columns):
    """Collect a DataFrame as tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats to nine significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return (
            tuple(map(normalize, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(normalize, rows))


def read_table_rows(data_dir, name):
    """Read the rows of an input table as dictionaries."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_distinct_records(data_dir):
    return list(
        {
            row["record_id"]: row for row in read_table_rows(data_dir, "log_records")
        }.values()
    )


def run_sql(data_dir, query):
    """Run a DuckDB query against the input tables and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = conn.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(result, data_dir, query):
    columns, expected_rows = run_sql(data_dir, query)
    assert expected_rows, "the input does not exercise this query"
    assert result.columns == columns
    actual = to_multiset(result.collect())
    expected = to_multiset(expected_rows)
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])


def list_data_files(directory):
    """Recursively list data files, sorted by path, excluding the hidden and metadata files that readers skip."""
    paths = sorted(path for path in Path(directory).rglob("*") if path.is_file())
    return [
        path
        for path in paths
        if not any(name[0] in "._" for name in path.relative_to(directory).parts)
    ]


def read_file_lines(*paths):
    return [
        line
        for path in paths
        for line in Path(path).read_bytes().decode().split("\n")[:-1]
    ]


def report_lines(report_dir):
    """Read the lines of a report, which must consist of exactly one data file."""
    (path,) = list_data_files(report_dir)
    return read_file_lines(path)


def write_shard(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recording_shuffles(spark):
    """Yield a list that is populated on exit with the shuffle write bytes of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    shuffle_bytes = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield shuffle_bytes
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            shuffle_bytes.append(
                sc._jsc.sc()
                .statusStore()
                .lastStageAttempt(stage_id)
                .shuffleWriteBytes()
            )


@contextmanager
def spark_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def stopping_at(owner, method):
    """Simulate a crash by patching ``method`` to raise, and assert that the enclosed job fails with that error."""
    with mock.patch.object(
        owner, method, side_effect=OSError("stopped")
    ), pytest.raises(Exception, match="stopped"):
        yield
