"""Data-quality checks, all evaluated in a single table scan."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct
from pyspark.sql.types import DataType

from yieldmap.workspace import materialise

log = logging.getLogger(__name__)


class QualityError(RuntimeError):
    """Raised when a table fails an enforced data-quality check."""


@dataclass(frozen=True)
class Check:
    """A named check that counts violations in a DataFrame. Can be declared before a SparkSession exists."""

    name: str
    violations: Callable[[DataFrame], Column]


def forbid(name: str, condition: Callable[[], Column]) -> Check:
    """Check that no row satisfies ``condition``. Rows where it evaluates to null pass."""
    return Check(name, lambda df: count_if(condition()))


def not_empty(name: str) -> Check:
    return Check(name, lambda df: count("*") == 0)


def has_type(
    name: str, build_expr: Callable[[], Column], expected_type: DataType
) -> Check:
    """Check the data type of the expression returned by ``build_expr``. Values are not inspected."""
    return Check(
        name,
        lambda df: lit(df.select(build_expr()).schema[0].dataType != expected_type),
    )


def not_null(name: str, column: str) -> Check:
    return forbid(name, lambda: col(column).isNull())


def matches(name: str, column: str, pattern: str) -> Check:
    """Check that every non-null value contains a match for the regular expression."""
    return forbid(name, lambda: ~col(column).rlike(pattern))


def max_length(name: str, column: str, length: int) -> Check:
    """Check that no value is longer than ``length`` characters."""
    return forbid(name, lambda: F.length(column) > length)


def validate(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return a report with one row per check: ``check_name``, ``rows_checked``, ``violations`` and ``passed``."""
    results = [
        struct(
            lit(check.name).alias("check_name"),
            count("*").alias("rows_checked"),
            check.violations(df).cast("long").alias("violations"),
        )
        for check in checks
    ]
    report = df.agg(array(*results).alias("results")).select(inline("results"))
    return report.withColumn("passed", col("violations") == 0)


def materialise_and_enforce(report: DataFrame, fail: bool) -> DataFrame:
    """Materialise the report so it is computed once, ``enforce`` it and return the full report."""
    report = materialise(report)
    enforce(report, fail)
    return report


def enforce(report: DataFrame, fail: bool) -> None:
    """Log a warning for any failed checks, or raise ``QualityError`` if ``fail`` is set."""
    failure_summary = ", ".join(
        f"{check.check_name} ({check.violations} of {check.rows_checked} rows)"
        for check in report.collect()
        if not check.passed
    )
    if failure_summary and fail:
        raise QualityError(f"Violated checks: {failure_summary}")
    if failure_summary:
        log.warning("Violated checks: %s", failure_summary)


def require_non_empty(df: DataFrame, description: str) -> None:
    """Raise ``QualityError`` if the DataFrame is empty. Stops reading at the first row."""
    if df.isEmpty():
        raise QualityError(f"There are no {description}.")
