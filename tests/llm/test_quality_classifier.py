import random
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from yieldmap.llm.corpus import read_corpus_table
from yieldmap.llm.quality_classifier import (
    TrainingSettings,
    compute_acceptance_stats,
    non_negative_risk,
    quality_score,
    train_quality_model,
)
from yieldmap.llm.queries import train_quality_model_from_labels, quality_scores
from yieldmap.llm.text_features import (
    N_FEATURES,
    compute_ngram_frequencies,
    extract_text_features,
)


def collect_quality_scores(documents, model):
    return dict(documents.select("doc_id", quality_score(col("text"), model)).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_predicts_held_out_labels(spark, data_dir, folder):
    data_dir = str(Path(data_dir).with_name(folder))
    predictions = collect_by_id(quality_scores(spark, data_dir))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in predictions.values()
    )
    for quality in (0, 1):
        rows = [
            predictions[label["doc_id"]]
            for label in read_sample_rows(data_dir, "labels")
            if label["quality"] == quality
        ]
        held_out_correct = [
            row["predicted"] == quality for row in rows if row["held_out"]
        ]
        assert held_out_correct and sum(held_out_correct) >= 0.9 * len(held_out_correct)


@pytest.mark.parametrize("good_share", [0.4, 0.85])
def test_estimates_prior_and_detects_low_quality_without_negative_labels(
    spark, good_share
):
    rng = random.Random(6)
    n_good = int(1500 * good_share)
    # Generate low-quality texts by uppercasing, inserting symbols or repeating one word.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ### "),
        lambda text: "spam " * len(text.split()),
    ]
    texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(1500)]
    texts[n_good:] = [rng.choice(corruptions)(text) for text in texts[n_good:]]
    documents = with_conflicting_columns(
        make_documents_df(spark, texts + EDGE_CASE_TEXTS)
    )
    trusted_df = spark.createDataFrame(
        [(None,), (0,), *((doc_id,) for doc_id in range(0, n_good, 2))], "doc_id long"
    )
    model = train_quality_model(
        documents, trusted_df, TrainingSettings(max_trusted=800)
    )
    scores = collect_quality_scores(documents, model)
    assert model.prior == pytest.approx(good_share, abs=0.05)
    assert (
        sum((scores[doc_id] >= 0.3) == (doc_id < n_good) for doc_id in range(1500))
        >= 1480
    )
    assert [scores[1500 + i] for i in range(3)] == [0, 0, 0]
    assert all(0 <= score <= 1 for score in scores.values())


def test_rejects_texts_with_randomised_letters(spark, data_dir):
    rng = random.Random(7)
    labels = read_sample_rows(data_dir, "labels")
    good_ids = {label["doc_id"] for label in labels if label["quality"] == 1}
    texts = [
        row["text"]
        for row in read_sample_rows(data_dir, "documents")
        if row["doc_id"] in good_ids
    ]
    # These texts are corrupted for the test.
    corrupted = [
        re.sub("[a-z]", lambda _: rng.choice(string.ascii_lowercase), text)
        for text in texts
    ]
    model = train_quality_model_from_labels(
        read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    assert sum(
        score >= 0.3
        for score in collect_quality_scores(
            make_documents_df(spark, corrupted), model
        ).values()
    ) <= 0.02 * len(texts)


def test_features_match_hand_computed_values_regardless_of_batch(spark):
    text = "Ab ab 1.\nAb ab 1."
    ngram_frequencies = compute_ngram_frequencies(
        make_documents_df(spark, ["ab", "ab", None])
    )
    single, batched = (
        extract_text_features(pa.array(texts), ngram_frequencies)[0]
        for texts in ([text], [*EDGE_CASE_TEXTS, text, "x"])
    )
    char_features = np.sqrt(np.array([6, 2, 2, 4, 1, 0, 2, *[0] * 8]) / 17)
    count_features = [np.log(6), np.log(3), 2 / 6, 3 / 6, 2 / 6, 1 / 2]
    ngram_features = [
        4 / 6 * np.log1p(2**14),
        4 / 6 * np.log1p(2**15),
        1 / 6 * np.log1p(2**15),
    ]
    assert (
        single[0] == pytest.approx([*char_features, *count_features, *ngram_features])
        and (batched[-2] == single[0]).all()
    )


def test_risk_and_gradient_include_every_row(spark):
    rng = np.random.default_rng(8)
    features = np.repeat(rng.normal(size=(150, N_FEATURES)), 2, axis=0)
    weights = rng.normal(0, 0.3, N_FEATURES + 1)

    def mean_acceptance(weights):
        return np.mean(
            [1 / (1 + np.exp(-row @ weights[:-1] - weights[-1])) for row in features]
        )

    examples_df = spark.createDataFrame(
        pa.table({"features": features.tolist()})
    ).repartition(5)
    stats, zero_weight_stats = compute_acceptance_stats(
        examples_df, [weights, 0 * weights]
    )
    numerical_gradient = [
        (mean_acceptance(weights + step) - mean_acceptance(weights - step)) / 2e-5
        for step in 1e-5 * np.eye(len(weights))
    ]
    assert (stats.mean, stats.gradient) == (
        pytest.approx(mean_acceptance(weights)),
        pytest.approx(numerical_gradient, abs=1e-8),
    )
    assert non_negative_risk(zero_weight_stats, stats, 0.4) == pytest.approx(stats.mean)
    assert non_negative_risk(
        zero_weight_stats, stats._replace(mean=0.1), 0.4
    ) == pytest.approx(0.2)


def test_empty_trusted_set_accepts_all_texts_with_words(spark):
    documents = make_documents_df(spark, ["a b", "", None])
    empty_trusted_df = spark.createDataFrame([], "doc_id long")
    assert collect_quality_scores(
        documents, train_quality_model(documents, empty_trusted_df)
    ) == {0: 1, 1: 0, 2: 0}
    assert (
        collect_quality_scores(
            documents.limit(0),
            train_quality_model(documents.limit(0), empty_trusted_df),
        )
        == {}
    )
