"""Jobs that rank saved reports and maintain a table of the latest ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.columns import div
from loglens.operators.ordering import with_position
from loglens.operators.saved_reports import (
    REPORT_GROUP_KEYS,
    get_latest_runs,
    parse_saved_reports,
)
from loglens.operators.skew import join_lookup
from loglens.sources.files import FileSystemClient
from loglens.sources.scratch import checkpoint
from loglens.sources.stored import VersionedTable, get_distinct_days, log_date_in
from loglens.sources.text_files import write_text_files

LINES_PER_FILE = 1_000_000


def rank_saved_reports(runs: DataFrame, lines: DataFrame, output: str) -> DataFrame:
    """Rank the intervals of every finished ``interval_errors`` report by count, and return the rankings.

    Each ranking is written as ``count,label,tail`` lines to ``output/rankings/ID.0.txt``; large rankings
    roll over to ``ID.1.txt`` and so on. Invalid lines go to the Parquet table ``output/quarantine``.
    Both are published to ``output`` atomically.
    """
    fs = FileSystemClient(lines.sparkSession)
    fs.require_absent(output)
    kind = "interval_errors"
    parsed = parse_saved_reports(runs.filter(F.col("kind") == kind), lines, [kind])
    fields = ["n", "interval_label", "payload_tail"]
    valid_lines = parsed.filter("is_valid").select("report_id", "line_no", *fields)
    rankings = with_position(
        valid_lines, [F.desc("n"), "interval_label", "line_no"], ["report_id"]
    )
    file_name = F.format_string(
        "%d.%d.txt", "report_id", div(F.col("position") - 1, LINES_PER_FILE)
    )
    text = rankings.select(
        file_name.alias("source_file"),
        "position",
        F.concat_ws(",", *fields).alias("line"),
    )
    with fs.publishing(output) as staging:
        parsed.filter(~F.col("is_valid")).select(
            "report_id", "line_no", "line"
        ).write.parquet(f"{staging}/quarantine")
        write_text_files(
            text.repartition("source_file"), f"{staging}/rankings", ["position"]
        )
    return rankings.select("report_id", "position", *fields)


class LatestReports:
    """A persisted table with the lines of the latest report per kind, host and day.

    Loads are idempotent and may arrive out of order. Each report also has a marker row with a null
    line, so that an older run cannot overwrite a newer, empty report.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        report_schema = "kind string, host string, log_date date, saved_at timestamp_ntz, report_id long"
        self.table = VersionedTable(
            spark, path, f"{report_schema}, line_no long, line string", "log_date"
        )

    def load(self, runs: DataFrame, lines: DataFrame) -> None:
        """Upsert complete reports, rewriting only the date partitions where a latest report changes."""
        incoming = runs.filter("finished").select(
            *REPORT_GROUP_KEYS, "saved_at", "report_id"
        )
        existing = (
            self.table.read(get_distinct_days(incoming))
            .filter("line_no IS NULL")
            .select(incoming.columns)
        )
        existing_ids = existing.select("report_id", F.lit(True).alias("is_held"))
        latest_runs = checkpoint(
            get_latest_runs(incoming.union(existing)).join(
                existing_ids, "report_id", "left"
            )
        )
        changed_days = get_distinct_days(latest_runs.filter("is_held IS NULL"))
        if not changed_days:
            return
        candidates = (
            self.table.read(changed_days)
            .select(lines.columns)
            .union(lines)
            .dropna(subset="line_no")
        )
        reports = latest_runs.filter(log_date_in(changed_days)).drop("is_held")
        latest_lines = join_lookup(candidates, reports, "report_id").distinct()
        self.table.commit(
            latest_lines.unionByName(reports, allowMissingColumns=True).hint(
                "rebalance", "log_date"
            )
        )

    def read(self) -> DataFrame:
        """Return the lines of the latest reports."""
        return self.table.read().filter(F.col("line_no").isNotNull()).drop("saved_at")
