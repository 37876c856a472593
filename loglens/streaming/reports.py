"""Reports updated incrementally from a stream with a ``line`` column.

These reports aggregate across days, so no line counts as late and the state is one row per level or interval.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import reports
from loglens.operators.intervals import Intervals
from loglens.settings import DEFAULT_REPORT_SETTINGS as DEFAULTS
from loglens.settings import ERROR_INTERVALS, LEVEL_INTERVALS, ReportSettings
from loglens.streaming.job import StatefulReport


class LevelReport(StatefulReport):
    """Track the hit count ``n`` and maximum payload length ``max_len`` for each level."""

    def __init__(
        self, spark: SparkSession, path: str, settings: ReportSettings = DEFAULTS
    ) -> None:
        super().__init__(spark, path, "level string, n long, max_len long", ["level"])
        self._settings = settings

    def transform(self, stream: DataFrame) -> DataFrame:
        return reports.level_summary(stream, self._settings)


class IntervalLevelCounts(StatefulReport):
    """Count all hits (``n``) and hits whose payload matches the pattern (``n_matching``) per interval and level."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        intervals: Intervals = LEVEL_INTERVALS,
        settings: ReportSettings = DEFAULTS,
    ) -> None:
        schema = "interval_id long, level string, n long, n_matching long"
        super().__init__(spark, path, schema, ["interval_id", "level"])
        self._intervals = intervals
        self._settings = settings

    def transform(self, stream: DataFrame) -> DataFrame:
        groups = reports.extract_interval_hits(
            stream, self._intervals, self._settings
        ).groupBy("interval_id", "level")
        is_matching = F.col("payload").rlike(self._settings.pattern)
        return groups.agg(
            F.count("*").alias("n"), F.count_if(is_matching).alias("n_matching")
        )


class ErrorIntervalRanking(StatefulReport):
    """Rank intervals by error hit count ``n``. Each batch overwrites the entire ranking."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        intervals: Intervals = ERROR_INTERVALS,
        settings: ReportSettings = DEFAULTS,
    ) -> None:
        schema = "position long, n long, interval_id long, interval_label string"
        super().__init__(spark, path, schema, ["interval_id"])
        self._intervals = intervals
        self._settings = replace(settings, lists=False)

    def transform(self, stream: DataFrame) -> DataFrame:
        return reports.interval_error_counts(stream, self._intervals, self._settings)

    def finish(self, groups: DataFrame) -> DataFrame:
        return reports.rank_error_intervals(groups)
