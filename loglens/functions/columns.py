"""General column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown from downstream filters and joins.

    Catalyst inlines a column's expression into every predicate that references it, which would evaluate an
    expensive regex several times per row. Exploding a one-element array prevents that and preserves the rows.
    """
    return F.explode(F.array(value))


def is_full_match(text: Column, regex: str) -> Column:
    """Check whether all of ``text`` matches ``regex``. Anchoring with ``$`` would accept a trailing line terminator."""
    return text.rlike(rf"^(?:{regex})\z")


def is_error() -> Column:
    """Check whether the ``level`` column is exactly ERROR."""
    return F.col("level") == "ERROR"
