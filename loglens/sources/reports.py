"""Read and write reports as single, sorted, headerless text files.

The ``csv`` dialect quotes fields and serializes the array column as one JSON field, so every report round-trips
exactly. The ``plain`` dialect joins all values with the separator, as in ``label - LEVEL,n,a,b``. Payloads may
contain the separator, so the array cannot be parsed back and is read as a single ``payload_tail`` string.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.columns import is_full_match
from loglens.operators.reports import ranking_order
from loglens.settings import DEFAULT_REPORT_SETTINGS as DEFAULTS
from loglens.settings import ReportSettings, require_one_of
from loglens.sources.files import FileSystemClient

COUNT_PATTERN = "[0-9]{1,12}"

_TEXT_FIELDS = ("interval_label", "level")
_KEY_SEPARATOR = " - "
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class ReportLayout:
    """A report's fields in file order, its sort columns, and its optional array column.

    A report sorted by ``n`` is a ranking, in descending order of count.
    """

    fields: tuple[str, ...]
    order: tuple[str, ...]
    items: str | None = None

    @property
    def has_joint_key(self) -> bool:
        """Whether the plain dialect writes label and level as one composite key field."""
        return set(_TEXT_FIELDS) <= set(self.fields)

    @property
    def plain_fields(self) -> list[str]:
        """The fields of the plain dialect, where ``interval_label`` holds the composite key, if any."""
        excluded = ("interval_id", "level") if self.has_joint_key else ("interval_id",)
        return [name for name in self.fields if name not in excluded]


LAYOUTS = {
    "interval_levels": ReportLayout(
        ("interval_label", "level", "n"), ("interval_label", "level"), "payloads"
    ),
    "interval_errors": ReportLayout(
        ("interval_id", "interval_label", "n"), ("interval_label",), "payloads"
    ),
    "ranked_errors": ReportLayout(("n", "interval_label"), ("n",), "payloads"),
    "level_counts": ReportLayout(("level", "n"), ("level",)),
    "max_lengths": ReportLayout(("level", "max_len"), ("level",)),
    "pattern_levels": ReportLayout(
        ("interval_label", "level", "n"), ("interval_label", "level"), "instances"
    ),
    "ranked_pattern_errors": ReportLayout(("n", "interval_label"), ("n",), "instances"),
    "longest_matches": ReportLayout(("level", "match_len", "payload_len"), ("level",)),
}


def write_report(
    report: DataFrame, path: str, kind: str, settings: ReportSettings = DEFAULTS
) -> None:
    """Write a report in one of the ``LAYOUTS`` as a single file in the new directory ``path``.

    The directory is published only after the file is complete. The report is computed in parallel, and
    only its result rows go through the single write task.
    """
    require_one_of("kind", kind, LAYOUTS)
    layout = LAYOUTS[kind]
    item_cols = [F.col(layout.items)] if layout.items in report.columns else []
    sort_cols = ranking_order(report) if layout.order == ("n",) else layout.order
    sorted_df = report.repartition(1).sortWithinPartitions(*sort_cols)
    with FileSystemClient(report.sparkSession).publishing(path) as staging_path:
        if settings.dialect == "csv":
            csv_df = sorted_df.select(*layout.fields, *map(F.to_json, item_cols))
            csv_df.write.csv(staging_path, sep=_csv_separator(settings), **_CSV_OPTIONS)
        else:
            if layout.has_joint_key:
                sorted_df = sorted_df.withColumn(
                    "interval_label", F.concat_ws(_KEY_SEPARATOR, *_TEXT_FIELDS)
                )
            tail = (item_cols or [F.lit("")]) if layout.items else []
            sorted_df.select(
                F.concat_ws(settings.separator, *layout.plain_fields, *tail)
            ).write.text(staging_path)


def read_report(
    spark: SparkSession, path: str, kind: str, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Read a report that was written with the same settings. Malformed lines raise an error."""
    require_one_of("kind", kind, LAYOUTS)
    layout = LAYOUTS[kind]
    if settings.dialect == "plain":
        is_valid, fields = parse_plain_line(F.col("value"), kind, settings)
        parse_error = F.raise_error(
            F.concat(F.lit(f"not a line of a report of kind {kind}: "), "value")
        )
        validated_cols = (
            F.when(is_valid, value).otherwise(parse_error).alias(name)
            for name, value in fields.items()
        )
        return spark.read.text(path).select(*validated_cols)
    items = [layout.items] if layout.items and settings.lists else []
    ddl = [
        f"{name} {'string' if name in (*_TEXT_FIELDS, *items) else 'long'}"
        for name in (*layout.fields, *items)
    ]
    csv_df = spark.read.csv(
        path,
        ", ".join(ddl),
        sep=_csv_separator(settings),
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
    return csv_df.withColumns(
        {
            name: F.from_json(name, "array<string>", {"mode": "FAILFAST"})
            for name in items
        }
    )


def parse_plain_line(
    line: Column, kind: str, settings: ReportSettings = DEFAULTS
) -> tuple[Column, dict[str, Column]]:
    """Parse a plain-dialect line of ``kind`` into a validity flag and, if valid, its typed fields by name."""
    layout = LAYOUTS[kind]
    names = layout.plain_fields + (["payload_tail"] if layout.items else [])
    tokens = F.split(line, re.escape(settings.separator), len(names))
    fields = {name: F.get(tokens, index) for index, name in enumerate(names)}
    if layout.has_joint_key:
        key = fields.pop("interval_label")
        level = F.substring_index(key, _KEY_SEPARATOR, -1)
        label = F.left(key, F.length(key) - F.length(level) - len(_KEY_SEPARATOR))
        fields = {"interval_label": label, "level": level, **fields}

    is_valid = F.size(tokens) == len(names)
    for name, text in fields.items():
        if name == "interval_label":
            is_valid &= text != ""
        elif name == "level":
            is_valid &= is_full_match(text, settings.level_pattern)
        elif name != "payload_tail":
            is_valid &= is_full_match(text, COUNT_PATTERN)
            fields[name] = text.try_cast("long")
    return is_valid, fields


def _csv_separator(settings: ReportSettings) -> str:
    """Escape backslashes in the separator, which Spark would otherwise parse as escape sequences."""
    return settings.separator.replace("\\", "\\\\")
