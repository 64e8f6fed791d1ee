"""Word tokenization of Arrow text batches in size-bounded chunks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target amount of text that a task processes at a time. A longer text is never split.
CHUNK_BYTES = 2 << 20

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in order. Word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``owners[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.counts))


def iter_chunks(batches: Iterable[Rows]) -> Iterator[Rows]:
    """Split string arrays, or record batches with a ``text`` column, into chunks of about ``CHUNK_BYTES``."""
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // CHUNK_BYTES, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array, lower: bool = False) -> TokenizedTexts:
    """Split on ASCII whitespace, optionally lower-casing ASCII letters first. A null text has no words."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    return _dictionary_encode_words(
        tokens, pc.greater(pc.binary_length(tokens.flatten()), 0)
    )


def count_repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each text, the number of non-blank lines and how many of them duplicate an earlier line."""
    raw_lines = pc.split_pattern(texts, "\n")
    lines = _dictionary_encode_words(
        raw_lines,
        pc.greater(pc.binary_length(pc.ascii_ltrim_whitespace(raw_lines.flatten())), 0),
    )
    text_indices, _ = count_occurrences(lines.owners, lines.codes)
    return lines.counts, lines.counts - np.bincount(text_indices, minlength=len(texts))


def count_occurrences(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text index, 32-bit code) pair."""
    pairs, counts = np.unique(
        text_indices << 32 | codes.astype(np.uint32), return_counts=True
    )
    return pairs >> 32, counts


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets delimiting them. Nulls are treated as empty."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def _dictionary_encode_words(tokens: pa.ListArray, mask: pa.Array) -> TokenizedTexts:
    encoded = tokens.flatten().filter(mask).dictionary_encode()
    text_indices = (
        pc.list_parent_indices(tokens)
        .filter(mask)
        .to_numpy()
        .astype(np.int64, copy=False)
    )
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_indices,
        np.bincount(text_indices, minlength=len(tokens)),
    )
