"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, transform


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so it is evaluated once per row. Must be used as a top-level column expression.

    The optimiser inlines a regular column's expression into every downstream filter and join key that
    references it. It cannot inline generator output, so the value goes through a single-row generator.
    """
    return explode(array(value))


def evaluate_struct_once(struct_col: Column) -> Column:
    """Like ``evaluate_once``, but for use in a ``select``, where it expands each struct field into a column."""
    return inline(array(struct_col))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often the body or its nested lambdas reference it."""
    return transform(array(value), body)[0]
