"""Text quality classifier trained with positive-unlabelled (PU) learning, using trusted texts as positives.

The unlabelled texts are a mixture of positives and negatives. The class prior is estimated during training
(best bin estimation; Garg et al., 2021). The negative-class risk is then the unlabelled risk minus the
positives' contribution. That difference is clamped at zero (Kiryo et al., 2017), since it would go negative if
the model overfitted the trusted texts. Each step aggregates the unlabelled risk, its gradient and its curvature
over all documents, for several step sizes in one pass.

The PU risk does not cover kinds of low-quality text that are absent from the corpus, so the loss also includes
a small penalty for accepting garbled copies of the trusted texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, shiftrightunsigned, xxhash64

from yieldmap.llm.batches import iter_chunks, build_list_array
from yieldmap.llm.text_features import (
    N_FEATURES,
    garbled,
    compute_ngram_frequencies,
    extract_text_features,
)
from yieldmap.operators.joins import broadcast_if_small
from yieldmap.workspace import stored

_NUM_SCORE_BINS = 200
_STEP_SIZE_FACTORS = (1 / 16, 1 / 4, 1, 3)
# Prior estimation only needs a ranking of the texts, which a model fitted with any initial prior provides.
_INITIAL_PRIOR = 0.5
_PRIOR_WARMUP_STEPS = 4


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training the quality classifier.

    Up to ``max_trusted`` trusted texts are sampled by hash as positives. All documents contribute to the
    unlabelled risk in each of the ``steps``, and to the prior estimate unless ``prior`` is set.
    ``weight_decay`` is divided by the number of positives, so small samples are regularised more strongly.
    """

    max_trusted: int = 20_000
    prior: float | None = None
    steps: int = 10
    weight_decay: float = 2.0
    garbled_weight: float = 0.05


@dataclass(frozen=True)
class QualityModel:
    """Logistic model over text features, with the class prior (fraction of good texts) used to train it."""

    familiarity: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float


class Acceptance(NamedTuple):
    """Score statistics for a set of texts: the mean, its gradient and curvature, and a normalised histogram."""

    mean: float
    gradient: np.ndarray
    curvature: np.ndarray
    bins: np.ndarray

    @staticmethod
    def sums(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the additive statistics for a batch as one flat array. The last weight is the bias."""
        design_matrix = np.column_stack([features, np.ones(len(features))])
        scores = _sigmoid(design_matrix @ weights)
        gradients = design_matrix * (scores * (1 - scores))[:, None]
        bins = np.bincount(
            np.minimum(scores * _NUM_SCORE_BINS, _NUM_SCORE_BINS - 1).astype(int),
            minlength=_NUM_SCORE_BINS,
        )
        return np.concatenate(
            [[scores.sum()], (gradients.T @ design_matrix).ravel(), bins]
        )

    @classmethod
    def of(cls, sums: np.ndarray) -> "Acceptance":
        means = sums / sums[-_NUM_SCORE_BINS:].sum()
        curvature = means[1:-_NUM_SCORE_BINS].reshape(N_FEATURES + 1, -1)
        return cls(means[0], curvature[-1], curvature, means[-_NUM_SCORE_BINS:])


def train_quality_model(
    documents: DataFrame,
    trusted: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> QualityModel:
    """Train on the ``text`` of all documents, treating those whose ``doc_id`` is in ``trusted`` as positives.

    Texts that are null or have no words are skipped, and long texts are not truncated. Duplicate documents
    count each time, duplicate trusted ids count once, and null trusted ids are ignored, as are other columns.
    If there are no trusted texts or no documents, the returned model accepts every text.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    familiarity = compute_ngram_frequencies(texts)
    features = texts.mapInArrow(
        partial(_extract_feature_batches, familiarity=familiarity),
        "doc_id long, features array<float>",
    )
    examples = stored(features, "quality-features")
    trusted_ids = broadcast_if_small(trusted.select(col("doc_id").cast("long")))
    n_trusted = examples.join(trusted_ids, "doc_id", "left_semi").count()
    if not n_trusted:
        return QualityModel(familiarity, np.zeros(N_FEATURES), np.inf, 1.0)
    trusted_texts = texts.join(trusted_ids, "doc_id", "left_semi")
    positives, corrupted = _sample_trusted_features(
        trusted_texts, n_trusted, familiarity, settings.max_trusted
    )
    weights, prior = _fit_weights_and_prior(
        positives, corrupted, examples.select("features"), settings
    )
    return QualityModel(familiarity, weights[:-1], float(weights[-1]), prior)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Return a quality score from 0 to 1 for the full text. Texts that are null or have no words score 0."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            extracted = (
                extract_text_features(chunk, model.familiarity)
                for chunk in iter_chunks([texts])
            )
            scores = [
                _sigmoid(features @ model.weights + model.bias) * has_words
                for features, has_words in extracted
            ]
            yield pa.array(np.concatenate([np.empty(0), *scores]))

    return score(text)


def compute_acceptance_stats(
    examples: DataFrame, candidates: list[np.ndarray]
) -> list[Acceptance]:
    """Compute score statistics over ``features`` per candidate weight vector. Only totals reach the driver."""
    sums = examples.mapInArrow(
        partial(_sum_acceptance, candidates=candidates), "cell long, value double"
    )
    totals = (
        sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")["value"]
        .to_numpy()
    )
    return [Acceptance.of(part) for part in np.split(totals, len(candidates))]


def non_negative_risk(
    positive: Acceptance, unlabelled: Acceptance, prior: float
) -> float:
    """Return the non-negative PU risk: the expected misclassification rate under the sigmoid loss."""
    return prior * (1 - positive.mean) + max(
        unlabelled.mean - prior * positive.mean, 0.0
    )


def estimate_class_prior(
    positive: Acceptance, unlabelled: Acceptance, n_positive: int
) -> float:
    """Estimate the fraction of positives in the unlabelled data using best bin estimation.

    Above a score threshold that only positives reach, the ratio of the unlabelled tail mass to the positive
    tail mass equals the prior. The threshold is chosen to minimise the upper confidence bound of that ratio.
    """
    positive_tail, unlabelled_tail = (
        np.cumsum(stats.bins[::-1]) for stats in (positive, unlabelled)
    )
    positive_tail, unlabelled_tail = (
        positive_tail[positive_tail > 0],
        unlabelled_tail[positive_tail > 0],
    )
    best_bin = np.argmin(
        (unlabelled_tail + np.sqrt(2 * np.log(40) / n_positive)) / positive_tail
    )
    return float(min(unlabelled_tail[best_bin] / positive_tail[best_bin], 1.0))


def _fit_weights_and_prior(
    positive_rows: np.ndarray,
    corrupted_rows: np.ndarray,
    examples: DataFrame,
    settings: TrainingSettings,
) -> tuple[np.ndarray, float]:
    """Fit the weights and class prior. Each step minimises the linearised risk in a curvature-scaled trust region."""
    decay = (
        settings.weight_decay
        / len(positive_rows)
        * np.append(positive_rows.std(axis=0) + 0.05, 1e-3) ** 2
    )
    prior = _INITIAL_PRIOR
    step_sizes, candidates = [1.0], [np.zeros(N_FEATURES + 1)]
    for step in range(settings.steps):
        labelled_stats = [
            [Acceptance.of(Acceptance.sums(rows, w)) for w in candidates]
            for rows in (positive_rows, corrupted_rows)
        ]
        trials = list(
            zip(
                step_sizes,
                candidates,
                *labelled_stats,
                compute_acceptance_stats(examples, candidates),
                strict=True,
            )
        )
        losses = [
            non_negative_risk(positive, unlabelled, prior)
            + settings.garbled_weight * corrupted.mean
            + decay @ weights**2 / 2
            for _, weights, positive, corrupted, unlabelled in trials
        ]
        step_size, weights, positive, corrupted, unlabelled = trials[np.argmin(losses)]
        if step >= min(_PRIOR_WARMUP_STEPS, settings.steps - 1):
            prior = (
                estimate_class_prior(positive, unlabelled, len(positive_rows))
                if settings.prior is None
                else settings.prior
            )

        metric = (
            unlabelled.curvature
            + settings.garbled_weight * corrupted.curvature
            + np.diag(decay)
        )
        smooth_grad = (
            settings.garbled_weight * corrupted.gradient
            + decay * weights
            - prior * positive.gradient
        )
        neg_risk = unlabelled.mean - prior * positive.mean
        neg_grad = unlabelled.gradient - prior * positive.gradient
        smooth_step, neg_step = np.linalg.solve(
            metric, np.column_stack([smooth_grad, neg_grad])
        ).T
        step_sizes = [step_size * factor for factor in _STEP_SIZE_FACTORS]
        # Descend on the negative-class risk only as far as it would stay non-negative.
        scales = np.clip(
            (neg_risk / np.array(step_sizes) - neg_grad @ smooth_step)
            / max(neg_grad @ neg_step, 1e-30),
            0,
            1,
        )
        candidates = [
            weights - size * (smooth_step + scale * neg_step)
            for size, scale in zip(step_sizes, scales, strict=True)
        ]
        step_sizes, candidates = [step_sizes[0], *step_sizes], [weights, *candidates]
    return candidates[0], prior


def _sample_trusted_features(
    texts: DataFrame, n_texts: int, familiarity: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to ``limit`` of the ``n_texts`` texts by hash and return their original and garbled features."""
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 1) / 2.0**63
    oversampled = texts.filter(sample_key <= (1.1 * limit + 100) / n_texts).mapInArrow(
        partial(_extract_feature_batches, familiarity=familiarity, also_garbled=True),
        "doc_id long, features array<float>, garbled array<float>",
    )
    sample = oversampled.orderBy(sample_key).limit(limit).toArrow()
    return _to_feature_matrix(sample["features"]), _to_feature_matrix(sample["garbled"])


def _extract_feature_batches(
    batches: Iterator[pa.RecordBatch],
    familiarity: np.ndarray,
    also_garbled: bool = False,
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches):
        features, has_words = extract_text_features(batch["text"], familiarity)
        lengths = np.full(len(batch), N_FEATURES)
        columns = {
            "doc_id": batch["doc_id"],
            "features": build_list_array(features.ravel(), lengths),
        }
        if also_garbled:
            columns["garbled"] = build_list_array(
                extract_text_features(garbled(batch["text"]), familiarity)[0].ravel(),
                lengths,
            )
        yield pa.record_batch(columns).filter(has_words)


def _sum_acceptance(
    batches: Iterator[pa.RecordBatch], candidates: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(1)
    for features in (_to_feature_matrix(batch["features"]) for batch in batches):
        totals = totals + np.concatenate(
            [Acceptance.sums(features, weights) for weights in candidates]
        )
    yield pa.record_batch({"cell": np.arange(len(totals)), "value": totals})


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(features).to_numpy().reshape(-1, N_FEATURES).astype(float)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
