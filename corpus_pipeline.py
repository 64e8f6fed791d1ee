"""Pipeline from raw documents to token ids: filter, deduplicate, sanitise, mix and encode.

Each stage takes ``(spark, docs, data_dir)``. All but the last return the ``documents`` schema and drop any extra
columns. Every stage processes very long texts without truncation and returns no rows for empty input. From the
second stage on, rows with a null id are dropped and duplicate ids resolve to the row with the maximum text value.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, length, row_number

from yieldmap.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from yieldmap.llm.jaccard import drop_near_duplicates
from yieldmap.llm.mixing import apply_mix
from yieldmap.llm.pieces import encode_documents, load_piece_model
from yieldmap.llm.quality_classifier import quality_score
from yieldmap.llm.queries import (
    MIN_QUALITY_SCORE,
    build_mix_plan,
    train_quality_model_from_labels,
)
from yieldmap.llm.sanitising import sanitise
from yieldmap.sources.stages import Stages

# Each Arrow batch is copied several times off-heap, and neither the JVM nor the Python worker releases that memory.
ARROW_BATCH_SETTING = ("spark.sql.execution.arrow.maxBytesPerBatch", "1m")


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including those with null text or no words."""
    docs = _prepare_stage_input(spark, docs)
    return docs.filter(
        quality_score(col("text"), train_quality_model_from_labels(docs, data_dir))
        >= MIN_QUALITY_SCORE
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% Jaccard similarity on five-word shingles, keeping the lowest id.

    Null and empty texts never match another document and are always kept.
    """
    return drop_near_duplicates(
        _prepare_stage_input(spark, docs), shingle_words=5, threshold_percent=80
    )


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Redact personal data and the terms that disclose it. No documents are dropped, and null text stays null."""
    return _replace_text(sanitise(_prepare_stage_input(spark, docs)), "sanitised")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample each source, including the null source, to its target weight. Texts with no words are dropped.

    A document sampled twice produces two rows with the same id.
    """
    docs = _prepare_stage_input(spark, docs)
    return _replace_text(apply_mix(docs, build_mix_plan(docs)), "text")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids and check that they decode back to its text. Null text gives null ids.

    The output key is ``(doc_id, epoch)``, where ``epoch`` numbers a document's rows from 0, untruncated copies first.
    """
    epoch = row_number().over(Window.partitionBy("doc_id").orderBy(desc("n_chars"))) - 1
    docs_with_epoch = _prepare_stage_input(spark, docs).withColumn("epoch", epoch)
    return encode_documents(docs_with_epoch, load_piece_model(), ["doc_id", "epoch"])


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("personal_data", remove_personal_data),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet under ``work_dir``.

    Pass the ``work_dir`` of a previous run to resume after its completed stages. By default, a new directory
    is created in the shared scratch space.
    """
    stages = Stages.at(spark, work_dir)
    completed_stages = []
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        is_complete = stages.has(name, newer_than=completed_stages)
        docs = (
            stages.read(name)
            if is_complete
            else stages.write(name, stage(spark, docs, data_dir))
        )
        completed_stages.append(name)
    return docs


def _prepare_stage_input(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Select the ``documents`` columns and set a small Arrow batch size unless the session already configures one."""
    conf_key, default_size = ARROW_BATCH_SETTING
    spark.conf.set(conf_key, spark.conf.get(conf_key, default_size))
    return docs.select(*DOCUMENT_COLUMNS)


def _replace_text(docs: DataFrame, column: str) -> DataFrame:
    return docs.withColumns(
        {"text": col(column), "n_chars": length(column).cast("long")}
    ).select(*DOCUMENT_COLUMNS)
