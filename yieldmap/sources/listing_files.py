"""CSV readers for short-stay listings.

Files are split into lines before fields are parsed, so an unbalanced quote corrupts only its own line and
header rows are dropped wherever they appear, such as in concatenated files.
"""

import csv
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_csv,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
)

from yieldmap.functions.evaluation import evaluate_struct_once, evaluate_once
from yieldmap.operators.joins import broadcast_if_small
from yieldmap.operators.quality import QualityError
from yieldmap.workspace import materialise

LISTING_COLUMNS = (
    "zipcode",
    "latitude",
    "longitude",
    "room_type",
    "accommodates",
    "bedrooms",
    "price",
    "review_scores_value",
)
HEADER = ",".join(LISTING_COLUMNS)
# Above this many distinct first lines, assume they are data rows rather than headers.
MAX_LAYOUTS = 1000

ListingReader = Callable[[SparkSession, str | list[str]], DataFrame]


def read_listing_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read listings from CSV files that contain ``LISTING_COLUMNS`` in order, with or without ``HEADER``."""
    return parse_listing_lines(
        spark.read.text(paths, recursiveFileLookup=True), col("value")
    )


def read_listing_files_by_header(
    spark: SparkSession, paths: str | list[str]
) -> DataFrame:
    """Read listings from CSV files in any column order, failing if a header lacks any of ``LISTING_COLUMNS``."""
    return read_csv_by_header(spark, paths, required=LISTING_COLUMNS)


def parse_listing_lines(df: DataFrame, line: Column) -> DataFrame:
    """Parse each CSV line into string columns. Empty and missing fields are null; extra fields are ignored."""
    return df.filter(line.rlike(r"\S") & (line != HEADER)).select(
        evaluate_struct_once(_parse_csv_line(line, LISTING_COLUMNS))
    )


def read_csv_by_header(
    spark: SparkSession, paths: str | list[str], required: Sequence[str] = ()
) -> DataFrame:
    """Read each CSV file using its own header and return the union of all columns as strings.

    Missing columns and empty fields are null. Columns are ordered by first appearance, starting with the
    widest header. A header with an empty or duplicate name, or missing a ``required`` column, raises a
    ``QualityError`` that names the file. Large files are still read in parallel.
    """
    lines_df = spark.read.text(paths, recursiveFileLookup=True).select(
        "value", "_metadata.file_path", "_metadata.file_block_start"
    )
    first_blocks_df = lines_df.filter(col("file_block_start") == 0).withColumn(
        "place", monotonically_increasing_id()
    )
    headers_df = materialise(
        first_blocks_df.groupBy("file_path").agg(
            min_by("value", "place").alias("header")
        )
    )
    layouts = _parse_headers(headers_df, required)
    column_names = list(
        dict.fromkeys(
            [*(name for layout in layouts.values() for name in layout), *required]
        )
    )
    if not layouts:
        return lines_df.select(
            *(col("value").alias(name) for name in column_names)
        ).limit(0)

    positional_names = [
        f"field_{index}" for index in range(max(map(len, layouts.values())))
    ]
    column_positions = coalesce(
        *(
            when(
                col("header") == header,
                lit(
                    [
                        layout.index(name) if name in layout else -1
                        for name in column_names
                    ]
                ),
            )
            for header, layout in layouts.items()
        )
    )
    data_df = lines_df.join(
        broadcast_if_small(headers_df.withColumn("places", column_positions)),
        "file_path",
    )
    data_df = data_df.filter(
        col("value").rlike(r"\S") & (col("value") != col("header"))
    )
    parsed_df = data_df.select(
        "places",
        evaluate_once(_parse_csv_line(col("value"), positional_names)).alias("fields"),
    )
    values = array(*(col("fields")[name] for name in positional_names))
    return parsed_df.select(
        *(
            get(values, col("places")[index]).alias(name)
            for index, name in enumerate(column_names)
        )
    )


def _parse_csv_line(line: Column, column_names: Sequence[str]) -> Column:
    return from_csv(
        line, ", ".join(f"{name} string" for name in column_names), {"escape": '"'}
    )


def _parse_headers(
    headers_df: DataFrame, required: Sequence[str]
) -> dict[str, list[str]]:
    """Validate each distinct header and map it to its column names, widest header first."""
    distinct_headers = (
        headers_df.groupBy("header")
        .agg(F.min("file_path"))
        .limit(MAX_LAYOUTS + 1)
        .collect()
    )
    if len(distinct_headers) > MAX_LAYOUTS:
        raise QualityError(
            f"The files start with more than {MAX_LAYOUTS} different lines; do they have headers?"
        )
    layouts = {}
    for header, file in sorted(distinct_headers):
        column_names = layouts[header] = next(csv.reader([header]), [])
        if (
            not column_names
            or "" in column_names
            or len({name.lower() for name in column_names}) < len(column_names)
        ):
            raise QualityError(
                f"The first line of {file} has an empty or repeated column name."
            )
        if missing := [name for name in required if name not in column_names]:
            raise QualityError(f"The header of {file} lacks {', '.join(missing)}.")
    return dict(sorted(layouts.items(), key=lambda item: -len(item[1])))
