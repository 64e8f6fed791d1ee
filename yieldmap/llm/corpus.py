"""Corpus table schemas and the conventions shared by all operators: word boundaries and document keys."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    length,
    lit,
    lower,
    max_by,
    octet_length,
    struct,
    to_json,
    translate,
    when,
)

from yieldmap.operators.joins import broadcast_if_small
from yieldmap.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``, which may be any Hadoop URI."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold, out of five deterministic folds. Null IDs are in no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == fold, lit(False))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Keep exactly one row per ``key``, for operators whose output references rows by that key.

    Rows with a null key cannot be referenced and are dropped. Among duplicates, the row with the
    greatest ``order_by`` value is kept. Only the keys and the duplicate rows are shuffled.
    """
    keyed_df = df.filter(col(key).isNotNull())
    duplicate_keys_df = (
        keyed_df.groupBy(key)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > 1)
        .select(key)
    )
    if duplicate_keys_df.isEmpty():
        return keyed_df
    duplicate_keys_df = broadcast_if_small(duplicate_keys_df)
    packed_df = keyed_df.select(key, struct("*").alias("row"))
    sort_key = struct(col("row")[order_by], to_json("row"))
    deduplicated_df = (
        packed_df.join(duplicate_keys_df, key, "left_semi")
        .groupBy(key)
        .agg(max_by("row", sort_key).alias("row"))
    )
    return (
        packed_df.join(duplicate_keys_df, key, "left_anti")
        .unionByName(deduplicated_df)
        .select("row.*")
    )
