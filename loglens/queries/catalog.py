"""Registry of built-in queries by name, with their DuckDB SQL equivalents where available."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loglens.queries import (
    audits,
    intervals,
    lines,
    models,
    records,
    reports,
    saved_reports,
    shards,
    streams,
    synthetic,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        reports,
        intervals,
        lines,
        shards,
        synthetic,
        saved_reports,
        audits,
        records,
        streams,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

STATEMENTS: dict[str, str] = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
