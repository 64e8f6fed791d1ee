"""Compute 64-bit word shingle hashes and prefix-filter signatures for set similarity joins.

The signatures are the partitioned k-wise prefixes of Wang et al. (Local Similarity Search for
Unstructured Text, 2016).
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash

from yieldmap.llm.batches import split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MASK = (1 << 63) - 1


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted, non-negative hashes.

    A text shorter than ``shingle_words`` yields a single shingle of all its words; a text without words yields none.
    """
    words = split_words(texts, lower=True)
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    padding = shingle_words - 1
    padded = np.zeros(len(words.codes) + padding * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.codes)) + padding * words.owners] = word_hashes[
        words.codes
    ]
    hashes = np.zeros(len(padded) - padding, np.uint64)
    for offset in range(shingle_words):
        hashes ^= padded[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes.byteswap(inplace=True)
    hashes *= _HASH_MULTIPLIER
    hashes >>= np.uint64(1)
    hashes = hashes.view(np.int64)

    starts = np.cumsum(words.counts + padding) - words.counts - padding
    sizes = np.maximum(words.counts - padding, words.counts > 0)
    return [
        _sorted_unique(hashes[start : start + size])
        for start, size in zip(starts, sizes, strict=True)
    ]


def parity_bitmap(shingles: np.ndarray, num_longs: int) -> np.ndarray:
    """Return a bitmap in which each shingle toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    parities = np.bincount(shingles % (64 * num_longs), minlength=64 * num_longs) & 1
    return np.packbits(parities.astype(np.uint8)).view(np.int64)


def prefix_signatures(
    size: int,
    shared_shingles: Sequence[tuple[int, int]],
    threshold_percent: int,
    class_limits: Sequence[int],
) -> dict[int, int]:
    """Return a set's signatures, such that any two sets meeting the similarity threshold share at least one.

    Signatures follow a global order. Each maps to an overlap upper bound: the maximum number of shingles the
    set can share with a candidate if this is their first common signature.

    ``shared_shingles`` lists sorted ``(frequency, shingle)`` pairs for those of the set's ``size`` shingles that
    also occur in other sets. A shingle whose frequency exceeds ``k - 1`` of the ``class_limits`` is in class ``k``
    and is indexed only in combinations of ``k``. To limit the number of combinations, each class is partitioned,
    with more partitions for larger sets. A set therefore emits signatures for its own size level and for every
    lower level that a matching set could have.
    """
    min_overlap = _min_overlap(size, threshold_percent)
    overlap_bounds = defaultdict(int)
    signatures_by_position = defaultdict(set)
    for level in range(min_overlap.bit_length() - 1, size.bit_length()):
        max_overlap = len(shared_shingles)
        for position, signatures in enumerate(
            _iter_signatures_by_shingle(
                shared_shingles, level, threshold_percent, class_limits
            )
        ):
            if max_overlap < min_overlap:
                break
            overlap_bounds[position] = max(overlap_bounds[position], max_overlap)
            signatures_by_position[position].update(signatures)
            # A candidate with none of these signatures must be missing one more shingle.
            max_overlap -= bool(signatures)
    return {
        signature: bound
        for position, bound in overlap_bounds.items()
        for signature in sorted(signatures_by_position[position])
    }


def _iter_signatures_by_shingle(
    shared_shingles: Sequence[tuple[int, int]],
    level: int,
    threshold_percent: int,
    class_limits: Sequence[int],
) -> Iterator[list[int]]:
    """Yield, for each shingle in order, the signatures that end with it.

    The first ``k - 1`` shingles in a partition of class ``k`` complete no signature, which lengthens the prefix.
    Small sets have too few shingles for that overhead and fall back to lower classes.
    """
    partition_counts, prefix_overhead = {1: 1}, 0
    for k in range(2, len(class_limits) + 2):
        num_partitions = max(1, (1 << level) // (2 * k))
        prefix_overhead += (k - 1) * num_partitions
        if prefix_overhead >= _min_overlap(1 << level, threshold_percent):
            break
        partition_counts[k] = num_partitions

    partitions = defaultdict(list)
    for frequency, shingle in shared_shingles:
        k = min(bisect_left(class_limits, frequency) + 1, len(partition_counts))
        if k == 1:
            yield [shingle]
            continue
        preceding = partitions[k, shingle % partition_counts[k]]
        yield [
            (shingle + sum(others)) & _HASH_MASK
            for others in combinations(preceding, k - 1)
        ]
        preceding.append(shingle)


def _min_overlap(size: int, threshold_percent: int) -> int:
    return -(-threshold_percent * size // 100)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]
