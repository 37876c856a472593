"""Build and parse rotated shard file names: ``series.yyyy-MM-dd.N.log``, where N is a zero-based index per day.

A name is considered dated if it has this format and a valid date. All components parse as null for other names.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.columns import is_full_match


def shard_name(series: str, log_date: Column, shard_index: Column) -> Column:
    """Build a shard's file name from its series, date and index."""
    return F.concat_ws(".", F.lit(series), log_date, shard_index, F.lit("log"))


def shard_date(source_file: Column) -> Column:
    """Extract the log date from the file name. The log lines themselves contain no date."""
    suffix = _shard_suffix(source_file)
    matches_format = (suffix != source_file) & is_full_match(
        suffix, r"[0-9]{4}-[0-9]{2}-[0-9]{2}\.[0-9]{1,9}\.log"
    )
    return F.when(matches_format, F.substring(suffix, 1, 10).try_cast("date"))


def shard_number(source_file: Column) -> Column:
    """Extract the shard's index within its day."""
    shard_index = F.substring_index(F.substring_index(source_file, ".", -2), ".", 1)
    return F.when(shard_date(source_file).isNotNull(), shard_index.try_cast("long"))


def shard_series(source_file: Column) -> Column:
    """Extract the path and base name shared by all shards of a log."""
    series = F.left(
        source_file, F.length(source_file) - F.length(_shard_suffix(source_file)) - 1
    )
    return F.when(shard_date(source_file).isNotNull(), series)


def is_marker_file(source_file: Column) -> Column:
    """Check whether the file's base name starts with a dot or an underscore. Readers skip such files."""
    return F.substring(F.substring_index(source_file, "/", -1), 1, 1).isin(".", "_")


def _shard_suffix(source_file: Column) -> Column:
    return F.substring_index(source_file, ".", -3)
