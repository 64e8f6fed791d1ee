"""Queries that run each corpus operator on the full tables in a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    floor,
    get,
    length,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from yieldmap.llm import (
    chat,
    embeddings,
    jaccard,
    language_model,
    licenses,
    mixing,
    pieces,
    repetition,
    sanitising,
)
from yieldmap.llm.corpus import in_fold, read_corpus_table
from yieldmap.llm.quality_classifier import (
    QualityModel,
    quality_score,
    train_quality_model,
)
from yieldmap.llm.sharding import plan_shards
from yieldmap.llm.whitening import (
    fit_whitening,
    identity_error,
    is_finite_vector,
    whitened,
)
from yieldmap.workspace import stored

LANGUAGE_MODEL_TEST_FOLD = 1
QUALITY_TEST_FOLD = 0
MIN_QUALITY_SCORE = 0.3
FIXED_POINT_SCALE = 256
WHITENED_COMPONENTS = 4
NUM_SHARDS = 16


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on an 80% split of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(LANGUAGE_MODEL_TEST_FOLD)
    model = language_model.train_language_model(documents.filter(~held_out))
    return language_model.score_documents(documents, model).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "perplexity"),
    )


def summarise_chats(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the formatted text back, and return counts and checksums per conversation."""
    formatted = col("formatted")
    parsed_columns = {
        "turns": chat.parse_turns(formatted),
        "loss": chat.extract_loss_text(formatted, col("loss_spans")),
    }
    serialised_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    conversations = chat.format_conversations(turns).withColumns(parsed_columns)
    return conversations.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialised_turns, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 90%."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return jaccard.cluster_by_jaccard(documents, shingle_words=3, threshold_percent=90)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9 and keep one per cluster."""
    return embeddings.cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def train_quality_model_from_labels(
    documents: DataFrame, data_dir: str
) -> QualityModel:
    """Train a quality model using only the positive labels outside the test fold."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return train_quality_model(
        documents, labels.filter((col("quality") == 1) & ~in_fold(QUALITY_TEST_FOLD))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality from its text alone."""
    documents = read_corpus_table(spark, data_dir, "documents")
    score = quality_score(
        col("text"), train_quality_model_from_labels(documents, data_dir)
    )
    scored = documents.select(
        "doc_id", in_fold(QUALITY_TEST_FOLD).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts and the spans of its PII and revealing terms."""

    def serialise_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    entity_spans = F.filter(
        "spans", lambda span: span["kind"].isin(*sanitising.ENTITY_KINDS)
    )
    return sanitising.sanitise(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *map(count_spans, sanitising.ENTITY_KINDS),
        sha2(serialise_spans(entity_spans), 256).alias("base_sha256"),
        serialise_spans(col("spans")).alias("spans"),
    )


def build_mix_plan(documents: DataFrame) -> DataFrame:
    """Plan a mix with round-robin source weights of 5, 2 and 1, sized at 150% of the corpus and capped at two epochs."""
    return mixing.plan_mix(
        documents, mixing.round_robin_weights((5, 2, 1)), total_share=1.5, max_epochs=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_mix_plan(read_corpus_table(spark, data_dir, "documents"))


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and flag those that pass the rules."""
    return repetition.check_repetition(read_corpus_table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses that it mentions."""
    return licenses.scan_licenses(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.word").cast("long").alias("first_word"),
        array_max("places.word").cast("long").alias("last_word"),
        array_join(sort_array(array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the SentencePiece model in TOKENIZER_DIR, and decode it again."""
    return pieces.encode_documents(
        read_corpus_table(spark, data_dir, "documents"), pieces.load_piece_model()
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the finite embeddings to fixed point, whiten them, and return the top four components of each.

    Vectors are deduplicated before fitting so that duplicates do not bias the model. ``deviation`` is the squared
    distance from the mean times the squared vector count: an exact integer, or null on 64-bit overflow.
    """
    vector = col("embedding")
    fixed_point = transform(
        vector, lambda value: floor(FIXED_POINT_SCALE * value.cast("double"))
    )
    finite_rows = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite_vector(vector)
    )
    quantised = finite_rows.withColumn("embedding", fixed_point)
    distinct_vectors = stored(quantised.select(vector).distinct(), "distinct-vectors")
    model = fit_whitening(distinct_vectors, WHITENED_COMPONENTS)

    elements = distinct_vectors.filter(size(vector) == len(model.mean)).select(
        posexplode(vector).alias("place", "value")
    )
    sums = lit(
        [
            total
            for _, total in sorted(
                elements.groupBy("place").agg(try_sum("value")).collect()
            )
        ]
    )
    n = lit(model.count).cast("long")
    diffs = zip_with(
        vector,
        sums.cast("array<long>"),
        lambda x, total: try_subtract(try_multiply(n, x), total),
    )
    deviation = aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    projected = quantised.select(
        "vec_id",
        deviation.alias("deviation"),
        whitened(vector, model).alias("coordinates"),
    )
    explained_variance = posexplode(
        lit(model.explained.tolist()).cast("array<double>")
    ).alias("place", "explained")
    return projected.select("*", explained_variance).select(
        *("vec_id", (col("place") + 1).alias("component"), n.alias("n"), "deviation"),
        *(get("coordinates", "place").alias("whitened"), "explained"),
        lit(identity_error(distinct_vectors, model)).alias("identity_error"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal size, co-locating identical texts.

    Shards are balanced by ``bytes``. Changing the shard count recomputes the assignment, so ``grown_shard`` is null.
    """
    return plan_shards(
        read_corpus_table(spark, data_dir, "documents"), NUM_SHARDS
    ).select(
        *("doc_id", "size", "text_crc32", lit("bytes").alias("law"), "shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )
