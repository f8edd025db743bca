"""Small helpers for composing column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Convert a column name to a ``Column``, passing an existing ``Column`` through unchanged."""
    return F.col(col) if isinstance(col, str) else col


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with logical AND."""
    return reduce(operator.and_, conditions)


def all_not_null(*col_names: str) -> Column:
    """Check whether all of the named columns are non-null."""
    return all_of(F.isnotnull(name) for name in col_names)


def with_pushdown_barrier(columns: Mapping[str, Column]) -> Column:
    """Wrap expensive columns in a single-row generator to block predicate pushdown.

    With plain aliases, Spark pushes a later filter below the projection and re-evaluates them for each reference in it.
    """
    return F.inline(
        F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
    )


def collect_sorted_list(value_col: str, order_col: str) -> Column:
    """Aggregate a group's values into an array sorted by ascending ``order_col``. The group size must be bounded."""
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]


def unpivot_values(values_by_label: Mapping[object, Column]) -> Column:
    """Return a generator expression that emits one ``(label, value)`` row per entry."""
    return F.stack(
        F.lit(len(values_by_label)),
        *(
            arg
            for label, value in values_by_label.items()
            for arg in (F.lit(label), value)
        )
    )
