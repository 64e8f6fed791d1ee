"""Sorting, ranking and top-k selection."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    desc_nulls_last,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from yieldmap.operators.sequences import (
    RANGE_ID_COLUMN,
    with_range_id,
    with_running_max,
)
from yieldmap.workspace import materialise

# monotonically_increasing_id() stores the partition ID in the upper bits and the row index in these lower bits.
_ROW_BITS = 33


def descending_order(
    metric_col: str, tiebreak_col: str = "postal_code"
) -> list[Column]:
    """Return a deterministic sort order: ``metric_col`` descending with nulls last, then ``tiebreak_col``."""
    return [desc_nulls_last(metric_col), asc(tiebreak_col)]


def top_k(
    rows: DataFrame, order: Sequence[Column | str], k: int, number: str = "rank_no"
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task keeps a local top ``k``, which avoids a full sort."""
    top_rows = rows.orderBy(*order).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias(number), "*"
    )


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    number: str = "rank_no",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    For ``k`` up to 1,000, Spark applies the group limit in each task before the shuffle, so skewed groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(number, row_number).filter(col(number) <= k)


def rank_all(
    rows: DataFrame, order: Sequence[Column | str], number: str = "rank_no"
) -> DataFrame:
    """Sort all rows and rank them from 1, without moving them to a single partition.

    Rows are sorted globally and numbered within each partition. The partition row counts then
    give each partition's starting offset.
    """
    sorted_rows = materialise(
        rows.orderBy(*order).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_rows.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset = get(lit(list(offsets)).cast("array<bigint>"), partition_id)
    return sorted_rows.select(
        (offset + col("_place").bitwiseAND(2**_ROW_BITS - 1)).alias(number),
        *rows.columns
    )


def pareto_frontier(
    rows: DataFrame, first_metric: str, second_metric: str
) -> DataFrame:
    """Return the non-dominated rows, maximising both metrics. Neither metric may be null.

    In descending ``first_metric`` order, a row is kept if its ``second_metric`` exceeds the preceding running maximum.
    """
    rows = materialise(rows)
    candidates = with_range_id(
        rows.groupBy(first_metric).agg(F.max(second_metric).alias(second_metric)),
        [],
        [desc(first_metric)],
    )
    running_maxima = with_running_max(
        candidates,
        [],
        [desc(first_metric)],
        col(RANGE_ID_COLUMN),
        {"_to_beat": second_metric},
    )
    frontier = running_maxima.filter(
        col("_to_beat").isNull() | (col(second_metric) > col("_to_beat"))
    )
    return rows.join(frontier, [first_metric, second_metric], "left_semi").select(
        *rows.columns
    )
