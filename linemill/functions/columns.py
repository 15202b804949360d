"""Helpers for writing column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_MASK = (1 << 33) - 1


def as_column(column: Column | str) -> Column:
    """Coerce a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(expr: Column | str) -> Column:
    """Wrap a top-level column expression so that downstream filters reuse its result.

    Spark inlines a column's expression into every filter that references it, which would parse
    each line repeatedly. Generators are never inlined, and this one yields exactly one row.
    Row order is preserved, but the optimizer loses track of the sort order.
    """
    return F.explode(F.array(expr))


def row_index_in_partition() -> Column:
    """Return the zero-based index of a row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(_ROW_MASK)
