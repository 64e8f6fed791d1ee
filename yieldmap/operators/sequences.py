"""Ordered per-key operations that avoid sorting all rows of a key in a single task.

A window partitioned by key sends all rows of that key to one task. These operators take a ``block``
expression that is non-decreasing in the sort order. Rows are windowed within their block, and only one or two
rows per block enter the window over the whole key. ``with_range_id`` builds evenly sized blocks for any data.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from yieldmap.workspace import materialise

RANGE_ID_COLUMN = "_range"


def with_range_id(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``RANGE_ID_COLUMN``, a block id covering about one task's worth of rows regardless of data skew.

    Range boundaries are sampled, so the result is materialised to keep each row's block id stable.
    """
    return materialise(
        rows.repartitionByRange(*keys, *order).withColumn(
            RANGE_ID_COLUMN, spark_partition_id()
        )
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` per key, ranking nulls lowest. Uses map-side partial aggregation."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*")


def with_lag(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` with the previous row's ``value_column`` per key, or null for the key's first row."""
    value_struct = struct(value_column)
    block_window = Window.partitionBy(*keys, "_block").orderBy(order)
    with_neighbours = rows.withColumn("_block", block).withColumns(
        {
            "_before": lag(value_struct).over(block_window),
            "_after": lead(order).over(block_window),
        }
    )
    boundary_window = Window.partitionBy(*keys, _lane()).orderBy(order)
    previous = coalesce("_before", lag(value_struct).over(boundary_window))
    return with_neighbours.withColumn(output_column, previous[value_column]).drop(
        "_block", "_before", "_after"
    )


def collapse_to_periods(
    rows: DataFrame,
    keys: Sequence[str],
    time_column: str,
    block: Column,
    value_column: str,
) -> DataFrame:
    """Collapse each key's consecutive rows with the same ``value_column`` into contiguous validity periods.

    Times must be unique within a key and values must not be null. Returns the keys, ``valid_from``,
    ``valid_to`` (null for the last period), the value, ``previous_value`` and ``row_count``.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_column)
    numbered = rows.withColumn("_block", block).withColumns(
        {
            "_before": lag(value_column).over(block_window),
            "_place": row_number().over(block_window),
            "_size": count("*").over(
                block_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    runs = numbered.filter(~col("_before").eqNullSafe(col(value_column))).withColumns(
        {
            "_after": lead(time_column).over(block_window),
            "_rows": coalesce(lead("_place").over(block_window), col("_size") + 1)
            - col("_place"),
        }
    )

    # Only the first and last run of a block can belong to a period that spans blocks.
    runs = runs.withColumn("_lane", _lane())
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy(time_column)
    linked_runs = runs.withColumns(
        {
            "_before": coalesce("_before", lag(value_column).over(boundary_window)),
            "_after": coalesce("_after", lead(time_column).over(boundary_window)),
        }
    )
    is_period_start = ~col("_before").eqNullSafe(col(value_column))
    return (
        linked_runs.withColumn(
            "valid_from",
            F.max(when(is_period_start, col(time_column))).over(boundary_window),
        )
        .groupBy(*keys, "_lane", "valid_from", value_column)
        .agg(
            max_by("_after", time_column).alias("valid_to"),
            min_by("_before", time_column).alias("previous_value"),
            F.sum("_rows").alias("row_count"),
        )
        .select(
            *keys, "valid_from", "valid_to", value_column, "previous_value", "row_count"
        )
    )


def with_running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    columns: Mapping[str, str],
) -> DataFrame:
    """For each ``name: column`` in ``columns``, add the column's running maximum over the key's preceding rows."""
    scanned = _scan(rows, keys, order, block, F.max, greatest, columns)
    return scanned.drop(*(f"{name}_overall" for name in columns))


def with_running_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    columns: Mapping[str, str],
) -> DataFrame:
    """For each ``name: column`` in ``columns``, add the column's running sum over the key's preceding rows.

    Also adds the total over all rows of the key as ``<name>_overall``.
    """
    return _scan(
        rows,
        keys,
        order,
        block,
        F.sum,
        lambda a, b: zeroifnull(a) + zeroifnull(b),
        columns,
    )


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    columns: Mapping[str, str],
) -> DataFrame:
    """Compute an exclusive prefix scan per key, combining in-block running aggregates with earlier block totals."""
    with_block = rows.withColumn("_part", struct(*keys, block.alias("_block")))
    block_totals = with_block.groupBy("_part").agg(
        *(aggregate(column).alias(name) for name, column in columns.items())
    )

    key_window = Window.partitionBy(*(f"_part.{key}" for key in keys))
    preceding_blocks = key_window.orderBy("_part._block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_prefixes = block_totals.select(
        "_part",
        *(aggregate(name).over(preceding_blocks).alias(name) for name in columns),
        *(
            aggregate(name).over(key_window).alias(f"{name}_overall")
            for name in columns
        ),
    )

    preceding_rows = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running = {
        name: combine(col(name), aggregate(column).over(preceding_rows))
        for name, column in columns.items()
    }
    return with_block.join(block_prefixes, "_part").withColumns(running).drop("_part")


def _lane() -> Column:
    """Return a window partition key that is null for each block's first and last row, grouping them across blocks.

    Interior rows already have both their lag and lead values, so they stay partitioned by block.
    """
    return when(col("_before").isNotNull() & col("_after").isNotNull(), col("_block"))
