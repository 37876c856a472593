"""Operators for saved plain-text reports whose source logs are no longer available.

``runs`` holds report metadata (report_id, kind, host, log_date, saved_at, finished) and ``lines`` holds
the report text (report_id, line_no, line). Unfinished runs are ignored. Runs are grouped by kind, host
and date; within a group, a later run supersedes an earlier one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.ordering import OrderedGroups
from loglens.operators.skew import join_lookup
from loglens.sources.reports import COUNT_PATTERN, parse_plain_line

SAVED_KINDS = (
    "level_counts",
    "max_lengths",
    "interval_levels",
    "interval_errors",
    "ranked_errors",
)
REPORT_GROUP_KEYS = ("kind", "host", "log_date")

# Report kinds whose lines start with a key followed by its metric value.
_KEYED_KINDS = tuple(kind for kind in SAVED_KINDS if kind != "ranked_errors")
_FIELD_TYPES = {
    "interval_label": "string",
    "level": "string",
    "n": "long",
    "payload_tail": "string",
}


def parse_saved_reports(
    runs: DataFrame, lines: DataFrame, kinds: Sequence[str] = SAVED_KINDS
) -> DataFrame:
    """Parse each distinct line into ``kind``, ``is_valid`` and typed fields, which are null for malformed lines."""
    finished_lines = join_lookup(
        lines.distinct(),
        runs.filter("finished").select("report_id", "kind"),
        "report_id",
    )
    parsed = finished_lines.withColumn(
        "fields", F.coalesce(*map(_parse_fields_for_kind, kinds))
    )
    is_valid = F.col("fields").isNotNull().alias("is_valid")
    return parsed.select("report_id", "line_no", "kind", is_valid, "fields.*", "line")


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the ``saved_at`` and ``report_id`` of the latest run per group, breaking ties by highest id."""
    return (
        runs.groupBy(*REPORT_GROUP_KEYS)
        .agg(F.max(F.struct("saved_at", "report_id")).alias("run"))
        .select(*REPORT_GROUP_KEYS, "run.*")
    )


def merge_reports(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate each group's latest report into fleet-wide metrics per kind and key: summed counts or max lengths."""
    latest_runs = get_latest_runs(
        runs.filter(F.col("finished") & F.col("kind").isin(*_KEYED_KINDS))
    )
    value = F.when(F.col("kind") == "max_lengths", F.max("n")).otherwise(F.sum("n"))
    grouped = join_lookup(
        _extract_report_metrics(lines),
        latest_runs.select("report_id", "kind"),
        "report_id",
    ).groupBy("kind", "report_key")
    return grouped.agg(value.alias("value"), F.count("*").alias("n_reports"))


def compare_reruns(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the metrics added, removed or changed between each report and the previous one in its group."""
    eligible_runs = runs.filter(F.col("finished") & (F.col("kind") != "ranked_errors"))
    run_groups = OrderedGroups.by_sorting(
        eligible_runs.select(
            F.struct(*REPORT_GROUP_KEYS).alias("slot"), "saved_at", "report_id"
        ),
        ["slot"],
        ["saved_at", "report_id"],
    )
    run_pairs = run_groups.with_previous("previous_id", F.col("report_id")).filter(
        F.col("previous_id").isNotNull()
    )
    pair_lookup = run_pairs.withColumnRenamed("report_id", "rerun_id")
    pair_lookup = pair_lookup.withColumn(
        "report_id", F.explode(F.array("rerun_id", "previous_id"))
    ).drop("slot", "saved_at")

    def get_metric(id_col: str) -> Column:
        return F.max(F.when(F.col("report_id") == F.col(id_col), F.col("n")))

    change_type = (
        F.when(F.col("old_n").isNull(), "added")
        .when(F.col("new_n").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        join_lookup(_extract_report_metrics(lines), pair_lookup, "report_id")
        .groupBy("rerun_id", "previous_id", "report_key")
        .agg(
            get_metric("previous_id").alias("old_n"),
            get_metric("rerun_id").alias("new_n"),
        )
        .filter(~F.col("old_n").eqNullSafe(F.col("new_n")))
        .withColumn("difference", change_type)
        .withColumnRenamed("rerun_id", "report_id")
    )


def _parse_fields_for_kind(kind: str) -> Column:
    """Parse a well-formed line of this kind into a struct of all ``_FIELD_TYPES``; other lines yield null."""
    is_valid, fields = parse_plain_line(F.col("line"), kind)
    fields = {
        "n" if name == "max_len" else name: value for name, value in fields.items()
    }
    typed_fields = (
        fields.get(name, F.lit(None)).cast(data_type).alias(name)
        for name, data_type in _FIELD_TYPES.items()
    )
    return F.when((F.col("kind") == kind) & is_valid, F.struct(*typed_fields))


def _extract_report_metrics(lines: DataFrame) -> DataFrame:
    """Extract ``n`` from the first line matching ``key,n[,...]`` for each report and ``report_key``."""
    valid_lines = lines.filter(F.col("line").rlike(rf"^[^,]++,{COUNT_PATTERN}(?:,|\z)"))
    metric_value = F.substring_index(F.substring_index("line", ",", 2), ",", -1).cast(
        "long"
    )
    grouped = valid_lines.groupBy(
        "report_id", F.substring_index("line", ",", 1).alias("report_key")
    )
    return grouped.agg(F.min_by(metric_value, "line_no").alias("n"))
