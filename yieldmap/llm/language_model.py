"""Document scoring with a log-bilinear language model trained on the whole corpus.

Tokens are lower-cased words plus one end-of-text token. The network predicts symbols: each of the most frequent
words has its own symbol, and all other words are hashed into classes by suffix. Within a class, a word's probability
is its smoothed relative frequency in the corpus, with some mass reserved for unseen words. The model is therefore
normalised over an open vocabulary: word counts are stored in a table, while the weights have a fixed size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    log10,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)

from yieldmap.llm.batches import (
    TokenizedTexts,
    iter_chunks,
    split_words,
    get_utf8_buffers,
)
from yieldmap.llm.corpus import deduplicate_by_key
from yieldmap.llm.log_bilinear import (
    NormaliserCache,
    Weights,
    train_nce_epoch,
    init_weights,
    log_probabilities,
)
from yieldmap.llm.scaling import look_up
from yieldmap.workspace import stored

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_TOKEN = ""

_SMOOTHING = 0.5
_MAX_CACHED_WORD_BYTES = 64
_INITIAL_ADAGRAD_ACCUMULATOR = 10.0


@dataclass(frozen=True)
class ModelSettings:
    """Model architecture and training hyperparameters.

    Training runs for one epoch, split into ``parts`` sequential rounds. Each round's texts are hash-partitioned into
    shards of about ``tokens_per_shard`` tokens, which are trained in parallel before their weights are averaged.
    Counts for up to ``cached_words`` of the most frequent words are sent to the tasks; all others are looked up
    with a join, so this setting does not affect scores.
    """

    own_symbols: int = 256
    ending_classes: int = 256
    context: int = 2
    dimensions: int = 16
    noise_samples: int = 16
    learning_rate: float = 0.1
    parts: int = 3
    tokens_per_shard: int = 1_000_000
    cached_words: int = 200_000
    seed: int = 0


@dataclass(frozen=True)
class Alphabet:
    """The most frequent words with their counts, and the smoothed token count of each symbol."""

    words: pa.Array
    counts: np.ndarray
    own_symbols: int
    masses: np.ndarray

    @property
    def prior(self) -> np.ndarray:
        return self.masses / self.masses.sum()

    def ranks_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's frequency rank, or -1 if the word is not cached."""
        return pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy()

    def symbols_of(self, words: pa.Array, ranks: np.ndarray) -> np.ndarray:
        class_symbols = self.own_symbols + _hash_suffixes(
            words, len(self.masses) - self.own_symbols
        )
        return np.where((ranks >= 0) & (ranks < self.own_symbols), ranks, class_symbols)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` holds the ``count`` of every ``word`` in the training corpus."""

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    alphabet: Alphabet
    weights: Weights


def train_language_model(
    documents: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train a model on the ``text`` column. Null texts are treated as empty, and empty input gives a uniform model.

    Rows are not deduplicated. Word counts are exact, and the weights do not depend on the partitioning.
    """
    texts = documents.select("text")
    count_words = partial(_count_words, classes=settings.ending_classes)
    partial_counts = texts.mapInArrow(
        count_words, "word string, ending long, count long"
    )
    vocabulary = stored(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count")),
        "vocabulary",
    )
    class_counts = (
        vocabulary.groupBy("ending")
        .agg(F.sum("count").alias("tokens"), count("*").alias("words"))
        .toArrow()
    )
    alphabet = _build_alphabet(vocabulary, class_counts, settings)

    n_tokens, n_distinct = (
        int(class_counts[name].to_numpy().sum()) for name in ("tokens", "words")
    )
    n_shards = settings.parts * math.ceil(
        max(n_tokens, 1) / settings.parts / settings.tokens_per_shard
    )
    sharded = documents.select("text", xxhash64("doc_id", "text").alias("luck"))
    sharded = sharded.withColumn("shard", pmod("luck", lit(n_shards)))

    weights = init_weights(
        len(alphabet.masses), settings.context, settings.dimensions, settings.seed
    )
    state = np.concatenate(
        [weights.flat(), np.full(len(weights.flat()), _INITIAL_ADAGRAD_ACCUMULATOR)]
    )
    for round_index in range(settings.parts):
        round_shards = sharded.filter(
            col("shard") % settings.parts == round_index
        ).groupBy("shard")
        shard_states = round_shards.applyInArrow(
            _make_shard_trainer(alphabet, weights, state, settings),
            "tokens long, state array<float>",
        )
        state = _average_shard_states(shard_states, state)
    weights = weights.filled_from(np.split(state, 2)[0])
    return LanguageModel(
        vocabulary.drop("ending"), n_tokens, n_distinct, alphabet, weights
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each document.

    ``score`` is the model's log10 probability of the text. ``base_score`` is the log10 probability under a unigram
    baseline with the same smoothing, and ``n_known`` counts the tokens seen in training.

    A null text is treated as empty and has only the end-of-text token. Long texts are not truncated and use about
    300 bytes of memory per word. Ids are deduplicated with ``deduplicate_by_key``, other columns are ignored, and
    empty input gives empty output.
    """
    texts = deduplicate_by_key(documents.select(col("doc_id").cast("long"), "text"))
    predictions = texts.mapInArrow(
        partial(_predict, alphabet=model.alphabet, weights=model.weights),
        "doc_id long, n_tokens long, n_known long, log_counts double, log_shares double",
    )
    uncached_words = texts.mapInArrow(
        partial(_extract_uncached_words, alphabet=model.alphabet),
        "doc_id long, word string",
    )
    uncached_scores = look_up(uncached_words, model.vocabulary, ["word"]).select(
        "doc_id",
        col("count").isNotNull().cast("long").alias("n_known"),
        log10(coalesce("count", lit(0)) + _SMOOTHING).alias("log_counts"),
    )
    partial_scores = predictions.unionByName(uncached_scores, allowMissingColumns=True)
    totals = partial_scores.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in predictions.columns[1:])
    )

    unigram_normaliser = model.n_tokens + _SMOOTHING * (model.n_distinct + 1)
    score = col("log_counts") + col("log_shares")
    return totals.select(
        *("doc_id", "n_tokens", "n_known"),
        (col("log_counts") - col("n_tokens") * math.log10(unigram_normaliser)).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


def _build_alphabet(
    vocabulary: DataFrame, classes: pa.Table, settings: ModelSettings
) -> Alphabet:
    """Build the alphabet from the most frequent words and the suffix class counts.

    Words are selected by a count threshold because a top-k would send every task's k words to a single task.
    """
    cacheable_words = vocabulary.filter(octet_length("word") <= _MAX_CACHED_WORD_BYTES)
    max_words = max(settings.cached_words, settings.own_symbols)
    histogram = (
        cacheable_words.groupBy("count")
        .agg(count("*").alias("words"))
        .orderBy(desc("count"))
        .limit(max_words)
        .toArrow()
    )
    cumulative_words = np.cumsum(histogram["words"].to_numpy())
    min_count = (
        histogram["count"]
        .to_numpy()[cumulative_words <= max_words]
        .min(initial=np.iinfo(np.int64).max)
    )
    top_words = cacheable_words.filter(col("count") >= int(min_count)).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])

    counts = top_words["count"].to_numpy()
    word_masses = (
        counts[
            : cumulative_words[cumulative_words <= settings.own_symbols].max(initial=0)
        ]
        + _SMOOTHING
    )
    class_masses = np.full(settings.ending_classes, _SMOOTHING)
    class_ids, tokens_per_class, words_per_class = (
        classes[name].to_numpy() for name in ("ending", "tokens", "words")
    )
    class_masses[class_ids] += tokens_per_class + _SMOOTHING * words_per_class
    np.subtract.at(
        class_masses, top_words["ending"].to_numpy()[: len(word_masses)], word_masses
    )
    masses = np.concatenate([word_masses, class_masses])
    return Alphabet(
        top_words["word"].combine_chunks(), counts, len(word_masses), masses
    )


def _average_shard_states(states: DataFrame, fallback: np.ndarray) -> np.ndarray:
    """Average the shard states, weighted by token count. Only the result is collected to the driver."""
    elements = states.select("tokens", posexplode("state").alias("cell", "value"))
    weighted_mean = F.sum(col("value").cast("double") * col("tokens")) / F.sum("tokens")
    means = (
        elements.groupBy("cell")
        .agg(weighted_mean.alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return means["value"].to_numpy() if len(means) else fallback


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = split_words(texts, lower=True)
    vocabulary = pa.concat_arrays(
        [words.vocabulary.cast(pa.string()), pa.array([END_TOKEN])]
    )
    codes = np.insert(words.codes, np.cumsum(words.counts), len(words.vocabulary))
    return TokenizedTexts(
        vocabulary,
        codes,
        np.repeat(np.arange(len(texts)), words.counts + 1),
        words.counts + 1,
    )


def _hash_suffixes(words: pa.Array, classes: int) -> np.ndarray:
    """Hash each word into a class by its last three bytes, a strong signal of its language and punctuation."""
    data, offsets = get_utf8_buffers(words)
    padded = np.append(data, np.uint8(0))
    suffixes = np.zeros(len(words), np.int64)
    for offset_from_end in (1, 2, 3):
        suffixes = (
            suffixes << 8
            | padded[
                np.where(
                    offsets[1:] - offset_from_end >= offsets[:-1],
                    offsets[1:] - offset_from_end,
                    -1,
                )
            ]
        )
    return (suffixes * 2654435761 >> 16) % classes


def _build_examples(
    tokens: TokenizedTexts, symbols: np.ndarray, weights: Weights
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's context (the preceding symbols, padded at the start of a text) and target symbol."""
    padding_symbol = len(weights.vectors) - 1
    dimensions = weights.vectors.shape[1]
    targets = symbols[tokens.codes]
    position = (
        np.arange(len(targets))
        - (np.cumsum(tokens.counts) - tokens.counts)[tokens.owners]
    )
    lags = range(1, len(weights.positions) // dimensions + 1)
    return (
        np.column_stack(
            [
                np.where(position >= lag, np.roll(targets, lag), padding_symbol)
                for lag in lags
            ]
        ),
        targets,
    )


def _count_words(
    batches: Iterator[pa.RecordBatch], classes: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches):
        tokens = _tokenize(batch["text"])
        class_ids = _hash_suffixes(tokens.vocabulary, classes)
        yield pa.record_batch(
            {
                "word": tokens.vocabulary,
                "ending": class_ids,
                "count": np.bincount(tokens.codes),
            }
        )


def _make_shard_trainer(
    alphabet: Alphabet,
    weights_template: Weights,
    state: np.ndarray,
    settings: ModelSettings,
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that trains on one shard, starting from ``state``.

    Row order and noise samples are determined by the shard, so reruns are reproducible.
    """

    def train_shard(shard: pa.Table) -> pa.Table:
        weights, accumulators = map(weights_template.filled_from, np.split(state, 2))
        rng = np.random.default_rng([settings.seed, shard["shard"][0].as_py()])
        n_tokens = 0
        for texts in iter_chunks([shard.sort_by("luck")["text"].combine_chunks()]):
            tokens = _tokenize(texts)
            symbols = trimmed_alphabet.symbols_of(
                tokens.vocabulary, trimmed_alphabet.ranks_of(tokens.vocabulary)
            )
            contexts, targets = _build_examples(tokens, symbols, weights)
            train_nce_epoch(
                weights,
                accumulators,
                contexts,
                targets,
                trimmed_alphabet.prior,
                settings.noise_samples,
                settings.learning_rate,
                rng,
            )
            n_tokens += len(targets)
        updated_state = pa.array(
            [np.concatenate([weights.flat(), accumulators.flat()])],
            pa.list_(pa.float32()),
        )
        return pa.table({"tokens": pa.array([n_tokens]), "state": updated_state})

    trimmed_alphabet = replace(
        alphabet,
        words=alphabet.words.take(np.arange(alphabet.own_symbols)),
        counts=np.zeros(0),
    )
    return train_shard


def _predict(
    batches: Iterator[pa.RecordBatch], alphabet: Alphabet, weights: Weights
) -> Iterator[pa.RecordBatch]:
    """Yield each text's score terms, excluding the counts of uncached words.

    A token's probability is its smoothed count times its symbol's probability, divided by the symbol's mass.
    """
    log_counts = np.append(np.log10(alphabet.counts + _SMOOTHING), 0.0)
    log_masses = np.log10(alphabet.masses)
    cache = NormaliserCache()
    for batch in iter_chunks(batches):
        tokens = _tokenize(batch["text"])
        ranks = alphabet.ranks_of(tokens.vocabulary)
        contexts, targets = _build_examples(
            tokens, alphabet.symbols_of(tokens.vocabulary, ranks), weights
        )
        symbol_log_probs = log_probabilities(
            weights, contexts, targets, alphabet.prior, cache
        ) / math.log(10)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": tokens.counts,
                "n_known": tokens.per_text(ranks[tokens.codes] >= 0).astype(np.int64),
                "log_counts": tokens.per_text(log_counts[ranks][tokens.codes]),
                "log_shares": tokens.per_text(symbol_log_probs - log_masses[targets]),
            }
        )


def _extract_uncached_words(
    batches: Iterator[pa.RecordBatch], alphabet: Alphabet
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches):
        tokens = _tokenize(batch["text"])
        is_uncached = (alphabet.ranks_of(tokens.vocabulary) < 0)[tokens.codes]
        doc_ids = batch["doc_id"].take(tokens.owners[is_uncached])
        words = tokens.vocabulary.take(tokens.codes[is_uncached])
        yield pa.record_batch({"doc_id": doc_ids, "word": words})
