"""Quality rules for repetition within a document, detected with a word-level suffix array."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide

from yieldmap.llm.batches import (
    TokenizedTexts,
    iter_chunks,
    build_list_array,
    count_repeated_lines,
    split_words,
    get_utf8_buffers,
)

SYMBOLS = b"#*$%&|<>"

_WINDOW_WORDS = 3
_METRICS_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "covered_chars long, longest_repeat long, repeat_spans array<struct<start: int, end: int>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a document must meet to pass the repetition check.

    The base rules require at least ``min_words`` words, with at most ``max_window_percent`` percent of them in
    repeated trigrams. The other rules apply to maximal repeats of at least ``min_repeat_words`` words, which may
    cover at most ``max_covered_fraction`` of the word characters and be at most ``max_repeat_words`` long.
    """

    min_words: int = 50
    max_window_percent: int = 50
    min_repeat_words: int = 8
    max_covered_fraction: float = 0.4
    max_repeat_words: int = 500


def check_repetition(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics over each full text and apply the rules, without a shuffle.

    Returns ``doc_id``; ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``;
    ``n_dup_lines``, the number of lines that contain a word and duplicate an earlier line; ``n_repeat_words``,
    the number of words in repeated trigrams; ``base_failed``; ``kept``; ``covered_fraction``;
    ``longest_repeat`` in words; and ``repeat_spans``, the union of the repeats as zero-based, end-exclusive
    word offsets. Words are matched exactly. Every occurrence of a repeat counts, including the first,
    and occurrences may overlap.

    Null or empty texts get zero metrics and fail. Rows are processed independently, even if their ids are null
    or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    metrics = texts.mapInArrow(
        partial(_compute_repetition_metrics, min_repeat_words=rules.min_repeat_words),
        _METRICS_SCHEMA,
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_window_percent * n_words
    )
    covered_fraction = coalesce(try_divide("covered_chars", "word_chars"), lit(0.0))
    within_limits = (covered_fraction <= rules.max_covered_fraction) & (
        col("longest_repeat") <= rules.max_repeat_words
    )
    return metrics.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & within_limits).alias("kept"),
        covered_fraction.alias("covered_fraction"),
        *("longest_repeat", "repeat_spans"),
    )


def _compute_repetition_metrics(
    batches: Iterator[pa.RecordBatch], min_repeat_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches):
        texts = batch["text"]
        words = split_words(texts)
        word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        repeat_lengths = _longest_repeat_lengths(words)
        is_covered = _covered(repeat_lengths, min_repeat_words)
        longest_repeat = np.zeros(len(texts), np.int64)
        np.maximum.at(longest_repeat, words.owners, repeat_lengths)
        metrics = {
            "n_words": words.counts,
            "word_chars": words.per_text(word_lengths),
            "n_symbols": _count_symbols(texts),
            "n_dup_lines": count_repeated_lines(texts)[1],
            "n_repeat_words": words.per_text(_covered(repeat_lengths, _WINDOW_WORDS)),
            "covered_chars": words.per_text(word_lengths * is_covered),
            "longest_repeat": longest_repeat,
        }
        metrics = {name: values.astype(np.int64) for name, values in metrics.items()}
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                **metrics,
                "repeat_spans": _mask_to_spans(is_covered, words),
            }
        )


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = get_utf8_buffers(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), offsets))


def _longest_repeat_lengths(words: TokenizedTexts) -> np.ndarray:
    """Return the length of the longest sequence starting at each word that also occurs elsewhere in its text.

    This is the depth of the innermost LCP interval containing the suffix, i.e. the larger of its LCP values
    with its two neighbours in the suffix array. All texts are sorted together, each with a disjoint alphabet
    and its own sentinel, so repeats never cross text boundaries.
    """
    alphabet_size = len(words.vocabulary) + 1
    positions = np.arange(len(words.codes)) + words.owners
    symbols = np.repeat(np.arange(len(words.counts)) * alphabet_size, words.counts + 1)
    symbols[positions] += words.codes + 1
    suffixes, ranks = _build_suffix_array(symbols)
    lcp = np.concatenate(
        [[0], _common_prefix_lengths(suffixes[:-1], suffixes[1:], ranks), [0]]
    )
    lengths = np.empty(len(symbols), np.int64)
    lengths[suffixes] = np.maximum(lcp[:-1], lcp[1:])
    return lengths[positions]


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique.

    Also returns the ranks after each step: suffixes tie in ``ranks[k]`` when their first ``2**k`` symbols match.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    rank = np.zeros(size, np.int32)
    tied, keys, ranks = np.arange(size), symbols, []
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied], keys = suffixes[tied][order], keys[order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank = rank.copy()
        rank[suffixes[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            rank[suffixes[tied]].astype(np.int64) * size
            + rank[suffixes[tied] + (1 << len(ranks))]
        )
        ranks.append(rank)
    return suffixes, ranks


def _common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, ranks: list[np.ndarray]
) -> np.ndarray:
    """Compute the longest common prefix (LCP) length of each suffix pair by binary lifting over the ranks."""
    lengths = np.zeros(len(left), np.int64)
    pairs, pairs_by_level = np.arange(len(left)), []
    for rank in ranks:
        pairs = pairs[rank[left[pairs]] == rank[right[pairs]]]
        pairs_by_level.append(pairs)
    for level, (rank, pairs) in reversed(
        list(enumerate(zip(ranks, pairs_by_level, strict=True)))
    ):
        offsets = lengths[pairs]
        lengths[pairs[rank[left[pairs] + offsets] == rank[right[pairs] + offsets]]] += (
            1 << level
        )
    return lengths


def _covered(repeat_lengths: np.ndarray, min_words: int) -> np.ndarray:
    """Return a mask of the words that fall within a repeat of at least ``min_words`` words."""
    position = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            np.where(repeat_lengths >= min_words, position + repeat_lengths, 0)
        )
        > position
    )


def _mask_to_spans(mask: np.ndarray, words: TokenizedTexts) -> pa.ListArray:
    """Convert a word mask into a list of contiguous ``[start, end)`` spans per text."""
    indices = np.flatnonzero(mask)
    padded = indices + words.owners[indices]
    run_starts = indices[np.diff(padded, prepend=-2) > 1]
    run_ends = indices[np.diff(padded, append=padded[-1:] + 2) > 1]
    text_indices = words.owners[run_starts]
    text_offsets = (np.cumsum(words.counts) - words.counts)[text_indices]
    bounds = [
        (run_starts - text_offsets).astype(np.int32),
        (run_ends + 1 - text_offsets).astype(np.int32),
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return build_list_array(
        spans, np.bincount(text_indices, minlength=len(words.counts))
    )
