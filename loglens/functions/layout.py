"""Format and parse the two line layouts: ``HH:mm:ss.SSS [thread] LEVEL logger - message``, with or without the logger."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.clock import format_time_of_day
from loglens.settings import LEVELS, LINE_LAYOUTS, require_one_of

DECLARED_LEVELS = ("TRACE", *LEVELS)
LINE_FIELDS = ("time", "thread", "level", "logger", "message")

_HEADER_REGEX = (
    r"^((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}) \[([^\]]*)\] "
    rf"({'|'.join(DECLARED_LEVELS)}) +(?:(?!- )([^ ]+) )?- "
)
_MALFORMED_HEADER_REGEX = r"^[^\]]*\] +[^ ]+ +(?:(?!- )[^ ]+ )?- "
_EXCEPTION_LINE_REGEX = r"^(?:Caused by: )?([A-Za-z0-9_.$]+(?:Exception|Error))(?::|\z)"


def format_line(layout: str = "long") -> Column:
    """Format the ts, thread, level, logger and message columns as a log line, or return null if ts is null.

    Other null fields become empty strings. The level is padded to five characters and never truncated.
    """
    require_one_of("layout", layout, LINE_LAYOUTS)
    thread, level, logger, message = (
        F.coalesce(name, F.lit("")) for name in LINE_FIELDS[1:]
    )
    padded_level = F.rpad(level, F.greatest(F.length(level), F.lit(5)), " ")
    logger_parts = [F.lit(" "), logger] if layout == "long" else []
    return F.concat(
        format_time_of_day(F.col("ts")),
        F.lit(" ["),
        thread,
        F.lit("] "),
        padded_level,
        *logger_parts,
        F.lit(" - "),
        message,
    )


def is_well_formed(line: Column) -> Column:
    """Check whether the line matches either layout."""
    return line.rlike(_HEADER_REGEX)


def extract_header_field(line: Column, name: str) -> Column:
    """Extract a header field by name. Returns an empty string if the field is missing or the line is malformed."""
    return F.regexp_extract(line, _HEADER_REGEX, LINE_FIELDS.index(name) + 1)


def extract_line_fields(line: Column) -> Column:
    """Parse a well-formed line into an array of ``LINE_FIELDS`` in one pass. A missing logger is an empty string."""
    return F.split(
        F.regexp_replace(line, _HEADER_REGEX, "$1\n$2\n$3\n$4\n"),
        "\n",
        len(LINE_FIELDS),
    )


def extract_message(line: Column) -> Column:
    """Strip the header, even if it is truncated or has an invalid time. Lines without a header are unchanged."""
    return F.regexp_replace(line, _MALFORMED_HEADER_REGEX, "")


def extract_exception_class(line: Column) -> Column:
    """Extract the exception class from a stack trace's first line or a ``Caused by:`` line; empty for other lines."""
    return F.regexp_extract(line, _EXCEPTION_LINE_REGEX, 1)
