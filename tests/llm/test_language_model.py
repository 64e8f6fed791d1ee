import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    tokenize_words,
)
from yieldmap.llm.language_model import (
    ModelSettings,
    score_documents,
    train_language_model,
)
from yieldmap.llm.log_bilinear import (
    NormaliserCache,
    train_nce_epoch,
    init_weights,
    log_probabilities,
    nce_gradients,
)
from yieldmap.llm.queries import lm_scores

SMALL_MODEL_SETTINGS = ModelSettings(
    own_symbols=10, ending_classes=8, cached_words=30, parts=2
)


def tokenize_text(text):
    return [*tokenize_words(text, lower=True), " "]


def assert_base_columns(actual, texts, training_texts):
    counts = Counter(token for text in training_texts for token in tokenize_text(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        tokens, row = tokenize_text(text), actual[doc_id]
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
            rel=1e-9,
        )
        assert -math.inf < row["score"] < 0
    return counts


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    actual = collect_by_id(lm_scores(spark, data_dir))
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(data_dir, "documents")
    }
    held_out = {n for n in texts if zlib.crc32(str(n).encode()) % 5 == 1}
    counts = assert_base_columns(
        actual, texts, [text for n, text in texts.items() if n not in held_out]
    )
    assert all(
        (row["held_out"], row["train_tokens"]) == (n in held_out, counts.total())
        for n, row in actual.items()
    )
    gain = sum(actual[n]["score"] - actual[n]["base_score"] for n in held_out)
    assert gain > 0.05 * sum(actual[n]["n_tokens"] for n in held_out)


def test_edge_case_scores_are_independent_of_cache_size(spark):
    rng = random.Random(2)
    training_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 50, "abc") for _ in range(60)),
    ]
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 60_000, "abcd")]
    documents = with_conflicting_columns(
        make_documents_df(
            spark, [*texts, "one", "unnamed"], [*range(len(texts)), 3, None]
        )
    )
    training_df = make_documents_df(spark, training_texts, partitions=1)
    scores = []
    for settings in (
        SMALL_MODEL_SETTINGS,
        ModelSettings(own_symbols=10, ending_classes=8, parts=2),
    ):
        actual = collect_by_id(
            score_documents(documents, train_language_model(training_df, settings))
        )
        assert_base_columns(actual, dict(enumerate(texts)), training_texts)
        scores.append([actual[n]["score"] for n in range(len(texts))])
    assert scores[0] == pytest.approx(scores[1], rel=1e-6)


def test_training_is_independent_of_partitioning(spark):
    rng = random.Random(3)
    settings = replace(SMALL_MODEL_SETTINGS, tokens_per_shard=2000)
    texts = [generate_text(rng, 50, "abc") for _ in range(300)]
    single_partition_model, multi_partition_model = (
        train_language_model(make_documents_df(spark, texts, partitions=n), settings)
        for n in (1, 32)
    )
    assert single_partition_model.weights.flat() == pytest.approx(
        multi_partition_model.weights.flat(), abs=1e-6
    )


def test_score_equals_sum_of_token_log_probabilities(spark):
    rng = random.Random(4)
    training_texts = [generate_text(rng, 50, "abc") for _ in range(100)]
    text = generate_text(rng, 30, "abcd")
    model = train_language_model(
        make_documents_df(spark, training_texts), SMALL_MODEL_SETTINGS
    )
    counts, (vectors, positions, biases) = (
        Counter(token for t in training_texts for token in tokenize_text(t)),
        model.weights,
    )

    def get_symbol_id(token):
        word = pa.array([token.strip()])
        return model.alphabet.symbols_of(word, model.alphabet.ranks_of(word))[0]

    smoothed_counts = np.array(
        [0.0] * model.alphabet.own_symbols + [0.5] * SMALL_MODEL_SETTINGS.ending_classes
    )
    for token, count in counts.items():
        smoothed_counts[get_symbol_id(token)] += count + 0.5
    expected_score, context = 0.0, [-1, -1]
    for token in tokenize_text(text):
        unnormalised = smoothed_counts * np.exp(
            vectors[:-1] @ (vectors[context].ravel() @ positions) + biases[:-1]
        )
        context = [get_symbol_id(token), context[0]]
        expected_score += math.log10(
            unnormalised[context[0]]
            / unnormalised.sum()
            * (counts[token] + 0.5)
            / smoothed_counts[context[0]]
        )
    assert score_documents(
        make_documents_df(spark, [text]), model
    ).first().score == pytest.approx(expected_score, rel=1e-5)


def test_empty_training_set_gives_uniform_model_and_empty_input_returns_no_rows(spark):
    model = train_language_model(make_documents_df(spark, []), SMALL_MODEL_SETTINGS)
    row = score_documents(make_documents_df(spark, ["a b"]), model).first()
    assert (row.n_known, row.base_score, row.score) == (
        0,
        0,
        pytest.approx(3 * math.log10(1 / 8), abs=0.05),
    )
    assert score_documents(make_documents_df(spark, []), model).count() == 0


def test_learns_word_order_and_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    prior = np.full(12, 1 / 12)
    contexts = rng.integers(0, 12, (200_000, 2))
    weights = init_weights(12, 2, 16, 0)
    squared_gradients = weights.filled_from(np.ones(len(weights.flat())))
    train_nce_epoch(
        weights,
        squared_gradients,
        contexts,
        (contexts[:, 1] + 1) % 12,
        prior,
        8,
        0.2,
        rng,
    )
    probabilities = np.exp(
        log_probabilities(
            weights, np.tile([3, 6], (12, 1)), np.arange(12), prior, NormaliserCache()
        )
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5) and probabilities[7] > 0.9


def test_normaliser_cache_collisions_do_not_change_probabilities():
    rng = np.random.default_rng(2)
    prior = np.full(12, 1 / 12)
    cache = NormaliserCache(slots=50)
    template = init_weights(12, 2, 4, 0)
    weights = template.filled_from(rng.normal(size=len(template.flat())))
    for _ in range(5):
        args = weights, rng.integers(0, 13, (80, 2)), rng.integers(0, 12, 80), prior
        assert log_probabilities(*args, cache) == pytest.approx(
            log_probabilities(*args, NormaliserCache()), abs=1e-5
        )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    template = init_weights(5, 2, 3, 0)
    params = rng.normal(0, 0.5, len(template.flat()))
    contexts = rng.integers(0, 6, (4, 2))
    targets = rng.integers(0, 5, 4)
    noise = rng.integers(0, 5, (2, 3))

    def log_likelihood(values):
        vectors, positions, biases = (
            array.astype(float) for array in template.filled_from(values)
        )
        odds = (
            np.exp(vectors[contexts].reshape(4, -1) @ positions @ vectors.T + biases)
            / 3
        )
        return sum(
            np.log(odds[n, targets[n]] / (1 + odds[n, targets[n]]))
            - np.log1p(odds[n, noise[n // 2]]).sum()
            for n in range(4)
        )

    numerical_gradient = [
        (log_likelihood(params + step) - log_likelihood(params - step)) / 2e-3
        for step in 1e-3 * np.eye(len(params))
    ]
    assert nce_gradients(
        template.filled_from(params), contexts, targets, noise
    ).flat() == pytest.approx(numerical_gradient, abs=2e-3)
