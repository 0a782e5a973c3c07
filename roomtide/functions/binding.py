"""Helpers that evaluate an expensive expression only once, however often it is referenced.

Spark inlines an expression into every filter and conditional branch that references it. That is harmless for
arithmetic, but multiplies the cost of parsing a page.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` as a single expression that evaluates `value` only once."""
    return transform(array(value), lambda x: func(x))[0]


def materialize_columns(**columns: Column) -> Column:
    """Wrap named columns for a `select` so downstream filters and projections reuse them instead of recomputing."""
    return materialize_fields(
        F.struct(*(column.alias(name) for name, column in columns.items()))
    )


def materialize_fields(struct: Column) -> Column:
    """Expand a struct's fields into columns that are evaluated only once, like `materialize_columns`."""
    return inline(array(struct))
