"""Data profiling for string columns before cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType


def get_string_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` per ``column_name`` and ``field_value``, including nulls, in a single scan."""
    unpivoted = df.unpivot([], list(columns), "column_name", "field_value")
    return unpivoted.groupBy("column_name", "field_value").agg(
        count("*").alias("row_count")
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return one row per string column, even for empty input, with null, empty and distinct counts and the mode."""
    columns = get_string_columns(df)
    value = col("field_value")
    row_count = col("row_count")
    placeholders = df.sparkSession.range(1).select(
        explode(lit(columns)).alias("column_name"),
        lit(None).alias("field_value"),
        lit(0).alias("row_count"),
    )
    most_frequent = F.min(
        when(value.isNotNull(), struct((-row_count).alias("rarity"), value))
    )
    return (
        value_counts(df, columns)
        .unionByName(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
            F.sum(when(value == "", row_count).otherwise(0)).alias("empty_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["field_value"].alias("top_value"),
            zeroifnull(-most_frequent["rarity"]).alias("top_count"),
        )
    )


def count_missing_values(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with ``row_count`` and the column's ``null_count``, ``empty_count`` and ``null_share``."""
    null_count = count_if(col(column).isNull())
    return df.agg(
        count("*").alias("row_count"),
        null_count.alias("null_count"),
        count_if(col(column) == "").alias("empty_count"),
        try_divide(null_count, count("*")).alias("null_share"),
    )
