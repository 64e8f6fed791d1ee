"""Predict a categorical label as the mode of similar training rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from yieldmap.operators.joins import attach
from yieldmap.workspace import materialise


def predict_mode(
    training_df: DataFrame,
    df: DataFrame,
    label_col: str,
    groupings: Sequence[Sequence[str]],
    min_rows: int,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the mode of ``label_col`` among matching training rows. Ties go to the lowest label.

    ``groupings`` lists sets of grouping columns from most to least specific. Each row uses the first
    grouping with at least ``min_rows`` matching training rows, falling back to the global mode.
    """
    columns = list(
        dict.fromkeys(column for grouping in groupings for column in grouping)
    )
    counts = materialise(
        training_df.groupBy(*columns, label_col).agg(count("*").alias("rows"))
    )

    def compute_mode(grouping: Sequence[str]) -> DataFrame:
        label_counts = counts.groupBy(*grouping, label_col).agg(
            F.sum("rows").alias("rows")
        )
        mode = F.min(struct((-col("rows")).alias("rarity"), label_col))[label_col]
        return label_counts.groupBy(*grouping).agg(
            mode.alias("winner"), F.sum("rows").alias("rows")
        )

    prediction_cols = [f"_guess_{level}" for level in range(len(groupings))]
    for prediction_col, grouping in zip(prediction_cols, groupings, strict=True):
        group_modes = compute_mode(grouping).filter(col("rows") >= min_rows)
        df = attach(
            df,
            group_modes.select(*grouping, col("winner").alias(prediction_col)),
            grouping,
        )
    global_mode = compute_mode([]).select("winner").scalar()
    return df.withColumn(output_col, coalesce(*prediction_cols, global_mode)).drop(
        *prediction_cols
    )
