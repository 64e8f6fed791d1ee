"""Apply user-defined Python rules to rows as UDFs.

Data is transferred in Arrow batches, but a rule still runs once per row, so use rules only for logic
that built-in functions cannot express.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.types import DataType


def apply_rule(
    df: DataFrame,
    rule: Callable,
    input_cols: Sequence[str],
    output_col: str,
    return_type: DataType | str,
) -> DataFrame:
    """Add ``output_col`` by applying the rule to the ``input_cols`` of each row."""
    return df.withColumn(output_col, udf(rule, return_type, useArrow=True)(*input_cols))


def register_rule(
    spark: SparkSession, name: str, rule: Callable, return_type: DataType | str
) -> Callable[..., Column]:
    """Register the rule as a SQL function and return the UDF for use in column expressions."""
    return spark.udf.register(name, udf(rule, return_type, useArrow=True))
