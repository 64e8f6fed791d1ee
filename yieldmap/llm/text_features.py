"""Text features for the quality classifier: character distribution, repetition and n-gram frequency."""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldmap.llm.batches import (
    TokenizedTexts,
    iter_chunks,
    count_occurrences,
    count_repeated_lines,
    split_words,
    get_utf8_buffers,
)

# Each byte class contributes one feature, based on its fraction of the text's bytes.
_BYTE_CLASSES = [
    *(
        chars.encode()
        for chars in (
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            " ",
            "\n\r",
            "\t",
        )
    ),
    *(
        chars.encode()
        for chars in (".", ",;:", "!?", "'\"-()", "|", "#*$%&", "<>{}[]=/\\", "@+_^~`")
    ),
    bytes(range(0xC0, 0x100)),
]
# Character trigrams, word unigrams and word bigrams are each counted in 2**_HASH_BUCKET_BITS hash buckets.
_NUM_NGRAM_TYPES = 3
_HASH_BUCKET_BITS = 15
_HASH_MULTIPLIER = np.uint32(2654435761)
N_FEATURES = len(_BYTE_CLASSES) + 6 + _NUM_NGRAM_TYPES


def compute_ngram_frequencies(documents: DataFrame) -> np.ndarray:
    """Return log-scaled corpus frequencies per n-gram type and hash bucket: 0 if unseen, log 2 at the mean count."""
    partial_counts = documents.select("text").mapInArrow(
        _count_ngrams, "slot long, count long"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((_NUM_NGRAM_TYPES, 1 << _HASH_BUCKET_BITS))
    counts.flat[totals["slot"].to_numpy()] = totals["count"].to_numpy()
    return np.log1p(
        counts * counts.shape[1] / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    ).astype(np.float32)


def extract_text_features(
    texts: pa.Array, familiarity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per text, and a mask of the texts that contain words."""
    data, offsets = get_utf8_buffers(texts)
    histograms = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets)
        ]
    )
    sizes = np.maximum(np.diff(offsets), 1)
    byte_features = [
        np.sqrt(histograms[:, list(byte_class)].sum(axis=1) / sizes)
        for byte_class in _BYTE_CLASSES
    ]

    words = split_words(texts, lower=True)
    n_words = np.maximum(words.counts, 1)
    text_indices, counts = count_occurrences(words.owners, words.codes)
    top_word_counts = np.ones(len(texts))
    np.maximum.at(top_word_counts, text_indices, counts)
    trigrams, word_indices, unigrams, bigrams = _hash_ngrams(words)
    bigram_text_indices, bigram_counts = count_occurrences(words.owners, bigrams)
    lines, duplicate_lines = count_repeated_lines(texts)

    word_bytes = np.bincount(word_indices, minlength=len(unigrams))
    trigram_scores = np.bincount(
        word_indices, familiarity[0, _hash_to_bucket(trigrams)], len(unigrams)
    )
    features = [
        *byte_features,
        np.log(n_words),
        np.log1p(
            words.per_text(pc.utf8_length(words.vocabulary).to_numpy()[words.codes])
            / n_words
        ),
        np.bincount(text_indices, minlength=len(texts)) / n_words,
        (top_word_counts - 1) / n_words,
        np.bincount(bigram_text_indices, bigram_counts - 1, len(texts)) / n_words,
        duplicate_lines / np.maximum(lines, 1),
        words.per_text((trigram_scores / word_bytes)[words.codes]) / n_words,
        words.per_text(familiarity[1, _hash_to_bucket(unigrams)][words.codes])
        / n_words,
        words.per_text(familiarity[2, _hash_to_bucket(bigrams)]) / n_words,
    ]
    return np.column_stack(features).astype(np.float32), words.counts > 0


def garbled(texts: pa.Array) -> pa.Array:
    """Replace each letter from a to z with a pseudo-random one, producing gibberish with the same structure."""
    data, offsets = get_utf8_buffers(texts)
    sizes = np.diff(offsets)
    seeds = (
        np.arange(len(data)) + np.repeat((sizes << 16) - offsets[:-1], sizes)
    ).astype(np.uint32)
    letters = (
        _hash_to_bucket(_mix_hash(_mix_hash(seeds) + data)) % 26 + ord("a")
    ).astype(np.uint8)
    replaced = np.where((data >= ord("a")) & (data <= ord("z")), letters, data)
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(replaced)
    )


def _hash_ngrams(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return trigram hashes, their word indices, unigram hashes and bigram hashes.

    There is one trigram per vocabulary byte, one unigram per vocabulary word, and one bigram per token, which
    combines it with the preceding token.
    """
    data, offsets = get_utf8_buffers(words.vocabulary)
    word_indices = np.repeat(np.arange(len(words.vocabulary)), np.diff(offsets))
    positions = np.arange(len(data)) - offsets[word_indices]
    data = data.astype(np.uint32)
    trigrams = _mix_hash(
        data
        | np.roll(data, 1) * (positions >= 1) << 8
        | np.roll(data, 2) * (positions >= 2) << 16
    )
    unigrams = _mix_hash(np.add.reduceat(trigrams, offsets[:-1], dtype=np.uint32))
    token_hashes = unigrams[words.codes]
    return (
        trigrams,
        word_indices,
        unigrams,
        token_hashes
        + _mix_hash(
            np.roll(token_hashes, 1) * (np.diff(words.owners, prepend=-1) == 0)
        ),
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values * _HASH_MULTIPLIER).byteswap() * _HASH_MULTIPLIER


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return hashes >> (32 - _HASH_BUCKET_BITS)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((_NUM_NGRAM_TYPES, 1 << _HASH_BUCKET_BITS))
    for batch in iter_chunks(batches):
        words = split_words(batch["text"], lower=True)
        trigrams, word_indices, unigrams, bigrams = _hash_ngrams(words)
        word_counts = np.bincount(words.codes, minlength=len(unigrams))
        for row, hashes, weights in zip(
            counts,
            (trigrams, unigrams, bigrams),
            (word_counts[word_indices], word_counts, None),
            strict=True,
        ):
            row += np.bincount(_hash_to_bucket(hashes), weights, len(row))
    buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        {"slot": buckets, "count": counts.ravel()[buckets].astype(np.int64)}
    )
