"""Shared DuckDB SQL fragments, written for readability rather than performance."""

from collections.abc import Sequence

from loglens.settings import DESIGNATED_PATTERN, LEVEL_PATTERN

DISTINCT_LINES = "(SELECT DISTINCT * FROM log_lines)"
DISTINCT_RECORDS = "(SELECT DISTINCT * FROM log_records)"
ERRORS_WITH_HOST_AND_TS = "(SELECT DISTINCT * FROM log_records WHERE level = 'ERROR' AND host IS NOT NULL AND ts IS NOT NULL)"

PAYLOAD = "list_filter(string_split(line, ' '), lambda token: token <> '')[-1]"
DATED_FILENAME_PATTERN = (
    r"'(?s)^(.*)\.([0-9]{4}-[0-9]{2}-[0-9]{2})\.([0-9]{1,9})\.log$'"
)
LOG_DATE = f"try_cast(regexp_extract(source_file, {DATED_FILENAME_PATTERN}, 2) AS DATE)"
LINE_PATTERN = (
    r"'(?s)^((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}) \[([^\]]*)\] "
    r"(TRACE|DEBUG|INFO|WARN|ERROR) +(?:([^ -][^ ]*|-[^ ]+) )?- (.*)$'"
)


def time_us(text_expr: str) -> str:
    """Build an expression that parses a time string to microseconds since midnight, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({text_expr}, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{{1,9}})?)?')
        THEN epoch_us(try_cast(left({text_expr}, 15) AS TIME)) END"""


LINE_TIME = time_us("split_part(line, ' ', 1)")


def instances(text_expr: str) -> str:
    """Build an expression that extracts all matches of the designated pattern from ``text_expr``."""
    return f"regexp_extract_all({text_expr}, '{DESIGNATED_PATTERN}')"


def levels(pattern: str = LEVEL_PATTERN) -> str:
    """Build an expression that lists the hits in ``line``: the first match of ``pattern`` in each token."""
    matches = f"list_transform(string_split(line, ' '), lambda token: regexp_extract(token, '{pattern}'))"
    return f"list_filter({matches}, lambda found: found <> '')"


def parsed_lines(source: str = "log_lines") -> str:
    """Build a subquery that adds ``time_us`` and ``payload`` to ``source``."""
    return f"(SELECT *, {LINE_TIME} AS time_us, {PAYLOAD} AS payload FROM {source})"


def hits(pattern: str = LEVEL_PATTERN, source: str = "log_lines") -> str:
    """Build a subquery that explodes parsed lines into one row per hit, with its ``level``."""
    return f"(SELECT *, unnest({levels(pattern)}) AS level FROM {parsed_lines(source)})"


def intervals(source: str = "time_intervals") -> str:
    """Build a subquery that adds ``start_us``, ``end_us`` and ``interval_label`` to an interval table."""
    bounds = f"SELECT *, {time_us('start_time')} AS start_us, {time_us('end_time')} AS end_us FROM {source}"
    return f"(SELECT *, {_time_label('start_us')} || ' - ' || {_time_label('end_us')} AS interval_label FROM ({bounds}))"


def named_interval_list(list_name: str) -> str:
    """Build a subquery that filters ``time_intervals`` by ``list_name``."""
    return f"(SELECT * FROM time_intervals WHERE list_name = '{list_name}')"


def literal_interval_list(bounds: Sequence[Sequence[str]]) -> str:
    """Build an inline interval table from ``(start, end)`` string pairs."""
    rows = ", ".join(
        f"({interval_id}, '', '{start}', '{end}')"
        for interval_id, (start, end) in enumerate(bounds)
    )
    return f"(SELECT * FROM (VALUES {rows}) AS given(interval_id, list_name, start_time, end_time))"


def first_matching_intervals(
    source: str = "time_intervals", start_op: str = "<", end_op: str = "<"
) -> str:
    """Build a subquery that maps each ``time_us`` in the logs to the first interval containing it in each list."""
    return f"""(
        SELECT list_name, time_us, min(interval_id) AS interval_id,
               arg_min(interval_label, interval_id) AS interval_label
        FROM (SELECT DISTINCT {LINE_TIME} AS time_us FROM log_lines)
        JOIN {intervals(source)} ON start_us {start_op} time_us AND time_us {end_op} end_us
        WHERE start_us < end_us
        GROUP BY list_name, time_us)"""


def interval_hits(source: str, pattern: str = LEVEL_PATTERN) -> str:
    """Build a subquery that joins each hit to the first interval containing it in each list."""
    return f"(SELECT * FROM {hits(pattern)} JOIN {first_matching_intervals(source)} USING (time_us))"


def _time_label(micros: str) -> str:
    width = f"""CASE WHEN {micros} % 60000000 = 0 THEN 5 WHEN {micros} % 1000000 = 0 THEN 8
        WHEN {micros} % 1000 = 0 THEN 12 ELSE 15 END"""
    return f"left(strftime(make_timestamp({micros}), '%H:%M:%S.%f'), {width})"
