"""Exact quantiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from yieldmap.operators.joins import attach
from yieldmap.operators.sequences import (
    RANGE_ID_COLUMN,
    with_range_id,
    with_running_sum,
)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: Column | str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute ``row_count``, ``mean`` and one quantile per ``name: probability`` for each group, ignoring nulls.

    Quantiles are linearly interpolated at position ``probability * (n - 1)``. Spark's ``percentile`` holds
    all of a group's distinct values in one task's memory. Here they are counted first and then ranked in
    evenly sized ranges, so a skewed group is spread across many tasks.
    """
    value_counts = _cumulative_value_counts(
        df, keys, col(value_col) if isinstance(value_col, str) else value_col
    )
    return value_counts.groupBy(*keys).agg(
        F.sum("_count").alias("row_count"),
        (F.sum(col("_value") * col("_count")) / F.sum("_count")).alias("mean"),
        *(
            _interpolate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
    )


def with_quantile_class(
    df: DataFrame, keys: Sequence[str], value_col: str, classes: int, output_col: str
) -> DataFrame:
    """Add ``output_col``, the value's 1-based equal-frequency bucket within its group. Ties share a bucket."""
    bucket_index = floor(col("_below") * classes / col("_below_overall"))
    value_buckets = _cumulative_value_counts(df, keys, col(value_col)).select(
        *keys,
        col("_value").alias(value_col),
        (bucket_index + 1).cast("int").alias(output_col),
    )
    return attach(df, value_buckets, [*keys, value_col])


def _cumulative_value_counts(
    df: DataFrame, keys: Sequence[str], value_col: Column
) -> DataFrame:
    """Return each group's distinct non-null values, with their ``_count`` and the number of rows ``_below`` them."""
    values = df.withColumn("_value", value_col).filter(col("_value").isNotNull())
    counts = with_range_id(
        values.groupBy(*keys, "_value").agg(count("*").alias("_count")),
        keys,
        ["_value"],
    )
    return with_running_sum(
        counts, keys, ["_value"], col(RANGE_ID_COLUMN), {"_below": "_count"}
    ).drop(RANGE_ID_COLUMN)


def _interpolate_quantile(probability: float) -> Column:
    position = (col("_below_overall") - 1) * probability
    lower = F.max(when(col("_below") <= floor(position), col("_value")))
    upper = F.max(when(col("_below") <= ceil(position), col("_value")))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position % 1)
    )
