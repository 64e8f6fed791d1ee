"""Joins and running totals that tolerate key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from yieldmap.operators.joins import attach
from yieldmap.workspace import stored


def look_up(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a many-to-one sort-merge join that splits skewed keys and never broadcasts based on size estimates."""
    return attach(df, lookup_df.hint("merge"), keys, how)


def with_prefix_sum(
    df: DataFrame, amount: Column, group_by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``total_before``: the sum of ``amount`` over the preceding rows in the same group.

    Rows are range-partitioned by ``group_by`` and ``order``, which together must be unique. Each partition
    is summed independently and only one subtotal per partition and group is combined, so a group can span any
    number of tasks. ``df`` is scanned twice, once to sample the range boundaries.
    """
    partitioned = df.repartitionByRange(*group_by, *order).withColumns(
        {"_range": spark_partition_id(), "_amount": amount}
    )
    partitioned = stored(partitioned, "ranges")
    subtotals = partitioned.groupBy(*group_by, "_range").agg(
        F.sum("_amount").alias("_amount")
    )
    offsets = subtotals.select(
        *group_by,
        "_range",
        _exclusive_running_sum(group_by, ["_range"]).alias("_offset")
    )
    local_sums = partitioned.withColumn(
        "total_before", _exclusive_running_sum([*group_by, "_range"], order)
    )
    joined = attach(local_sums, offsets, [*group_by, "_range"])
    return joined.select(
        *df.columns, (col("total_before") + col("_offset")).alias("total_before")
    )


def _exclusive_running_sum(partition_by: Sequence[str], order: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("_amount").over(window) - col("_amount")
