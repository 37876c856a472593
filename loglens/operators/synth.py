"""Deterministic synthetic log generation: level sampling, pattern injection and complete log tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import draws
from loglens.functions.clock import MILLISECOND, add_microseconds
from loglens.functions.columns import div
from loglens.settings import (
    DEFAULT_GENERATOR_SETTINGS,
    DESIGNATED_TEMPLATE,
    MIN_MESSAGE_LENGTH,
    LEVEL_RANGES,
    SEED,
    GeneratorSettings,
    LevelRanges,
    PatternTemplate,
)

# Default values for nulls in the run settings table.
RUN_DEFAULTS = {
    "max_count": 0,
    "duration_minutes": 0,
    "time_period_ms": 1000,
    "min_string": 10,
    "max_string": 50,
    "frequency": 0.05,
}

RECORDS_PER_TASK = 1_000_000
RECORDS_PER_CHUNK = 10_000


def assign_levels(
    df: DataFrame,
    key: Sequence[str],
    ranges: LevelRanges = LEVEL_RANGES,
    seed: int = SEED,
) -> DataFrame:
    """Add a uniform random ``draw``, determined by ``key`` and ``seed``, and the ``level`` whose range contains it."""
    with_draw_df = df.withColumn("draw", _level_draw(key, seed))
    return with_draw_df.withColumn("level", draws.level_for_draw(F.col("draw"), ranges))


def inject_pattern(
    df: DataFrame,
    column: str,
    key: Sequence[str],
    template: PatternTemplate = DESIGNATED_TEMPLATE,
    frequency: float | Column = DEFAULT_GENERATOR_SETTINGS.frequency,
    seed: int = SEED,
) -> DataFrame:
    """Insert a pattern instance in the middle of ``column`` for a fraction of rows, and add it as ``instance``.

    Row sampling and the generated instances depend only on ``key`` and ``seed``. Null values stay null.
    """
    text = F.col(column)
    with_instance_df = df.withColumn(
        "instance",
        F.when(
            text.isNotNull(), _generate_pattern_instance(key, template, frequency, seed)
        ),
    )
    return with_instance_df.withColumn(
        column, draws.insert_in_middle(text, F.col("instance"))
    )


def synthesize_logs(
    spark: SparkSession,
    n: int,
    start: datetime,
    settings: GeneratorSettings = DEFAULT_GENERATOR_SETTINGS,
) -> DataFrame:
    """Generate ``n`` records (record_id, ts, thread, level, logger, message), one per time step from ``start``."""
    records_df = RecordDraws.of_log(start, settings).add_to(
        generate_record_ids(spark, n)
    )
    return records_df.select("record_id", "ts", "thread", "level", "logger", "message")


def generate_record_ids(spark: SparkSession, n: int) -> DataFrame:
    """Generate sequential ``record_id`` values in ``[0, n)``, scaling the partition count with ``n``."""
    if n < 0:
        raise ValueError("the number of records must not be negative")
    return spark.range(0, n, numPartitions=_get_num_partitions(spark, n)).toDF(
        "record_id"
    )


@dataclass(frozen=True)
class RecordDraws:
    """Column expressions that generate a record's metadata ``fields`` and message components from its number."""

    fields: dict[str, Column]
    text_bits: Column
    text_length: Column
    instance: Column

    @classmethod
    def of_log(cls, start: datetime, settings: GeneratorSettings) -> "RecordDraws":
        """Build the expressions for a DataFrame with a ``record_id`` column."""
        start_ts = F.lit(start.isoformat()).cast("timestamp_ntz")
        run_cols = map(
            F.lit,
            (settings.step_ms, settings.min_len, settings.len_span, settings.frequency),
        )
        return cls._of(["record_id"], settings, [start_ts, *run_cols])

    @classmethod
    def of_runs(cls, settings: GeneratorSettings) -> "RecordDraws":
        """Build the expressions for a DataFrame with ``run_id``, ``record_no`` and the run settings columns."""
        run_cols = map(
            F.col,
            ("start_ts", "time_period_ms", "min_string", "max_string", "frequency"),
        )
        return cls._of(["run_id", "record_no"], settings, list(run_cols))

    @classmethod
    def _of(
        cls, key: Sequence[str], settings: GeneratorSettings, run: Sequence[Column]
    ) -> "RecordDraws":
        start_ts, step_ms, min_len, len_span, frequency = run
        extra_length = draws.integer_below(
            draws.random_bits(settings.seed, "length", *key), len_span
        )
        half_length = (
            div(F.greatest(min_len, F.lit(MIN_MESSAGE_LENGTH)) + extra_length, 2) + 1
        )
        fields = {
            "ts": add_microseconds(start_ts, F.col(key[-1]) * step_ms * MILLISECOND),
            "thread": F.lit(settings.thread),
            "level": draws.level_for_draw(
                _level_draw(key, settings.seed), settings.ranges
            ),
            "logger": F.lit(settings.logger),
        }
        instance = _generate_pattern_instance(
            key, settings.template, frequency, settings.seed
        )
        return cls(
            fields,
            draws.random_bits(settings.seed, "text", *key),
            half_length * 2,
            instance,
        )

    def add_to(self, df: DataFrame, blank: bool = False) -> DataFrame:
        """Add the generated record columns. ``blank`` uses spaces of the same length as the random text, which is cheaper."""
        length = self.text_length
        text = (
            F.repeat(F.lit(" "), length.cast("int"))
            if blank
            else draws.random_printable_text(self.text_bits, length)
        )
        records_df = df.withColumns(
            {**self.fields, "message": text, "instance": self.instance}
        )
        return records_df.withColumn(
            "message", draws.insert_in_middle(F.col("message"), F.col("instance"))
        ).drop("instance")


def validate_runs(runs: DataFrame) -> DataFrame:
    """Fill null run settings with defaults, and add ``n_records`` and a rejection ``reason`` (null for valid runs)."""
    period = F.col("time_period_ms")
    reason = F.when(period < 0, "negative time period").when(
        F.col("max_string") < 1, "max_string below 1"
    )
    duration_ms = F.col("duration_minutes").cast("long") * 60_000
    n_records = (
        F.when(reason.isNotNull(), 0)
        .when(F.col("max_count") > 0, F.col("max_count"))
        .when((duration_ms > 0) & (period > 0), div(duration_ms, period))
        .otherwise(0)
    )
    return runs.fillna(RUN_DEFAULTS).withColumns(
        {"n_records": n_records, "reason": reason}
    )


def get_rejected_runs(runs: DataFrame) -> DataFrame:
    """Return the ``run_id`` and rejection ``reason`` of each run that fails validation."""
    return (
        validate_runs(runs)
        .filter(F.col("reason").isNotNull())
        .select("run_id", "reason")
    )


def synthesize_runs(
    runs: DataFrame, settings: GeneratorSettings = DEFAULT_GENERATOR_SETTINGS
) -> DataFrame:
    """Generate records (run_id, record_no, ts, level, message) for every valid run in a run settings table.

    ``settings`` supplies the values not in the table: seed, level ranges and pattern template. Runs are
    split into chunks and repartitioned according to the output size, so a large run is spread across tasks.
    """
    nonempty_runs_df = validate_runs(runs).filter(F.col("n_records") > 0)
    total_records = nonempty_runs_df.agg(F.sum("n_records")).first()[0] or 0
    last_no = F.col("n_records") - 1
    chunks_df = nonempty_runs_df.withColumn(
        "first_no", F.explode(F.sequence(F.lit(0), last_no, F.lit(RECORDS_PER_CHUNK)))
    )
    record_numbers = F.sequence(
        "first_no", F.least(F.col("first_no") + (RECORDS_PER_CHUNK - 1), last_no)
    )
    repartitioned_df = chunks_df.repartition(
        _get_num_partitions(runs.sparkSession, total_records), "run_id", "first_no"
    )
    records_df = RecordDraws.of_runs(settings).add_to(
        repartitioned_df.withColumn("record_no", F.explode(record_numbers))
    )
    return records_df.select("run_id", "record_no", "ts", "level", "message")


def _level_draw(key: Sequence[str], seed: int) -> Column:
    return draws.uniform(draws.random_bits(seed, "level", *key))


def _generate_pattern_instance(
    key: Sequence[str], template: PatternTemplate, frequency: float | Column, seed: int
) -> Column:
    """Return a pattern instance for keys sampled with probability ``frequency``, and null otherwise."""
    is_sampled = draws.uniform(draws.random_bits(seed, "planted", *key)) < frequency
    return F.when(
        is_sampled,
        draws.random_pattern_instance(
            draws.random_bits(seed, "instance", *key), template
        ),
    )


def _get_num_partitions(spark: SparkSession, n_records: int) -> int:
    return max(spark.sparkContext.defaultParallelism, n_records // RECORDS_PER_TASK)
