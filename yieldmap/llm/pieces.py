"""SentencePiece encoding and decoding, using an Aho-Corasick automaton to drive a single Viterbi pass.

At each position the automaton follows its output links to report every piece that ends there, and each match
relaxes that position's best score. In a unigram model, a transition is scored by the piece's log-probability. In a
BPE model the scores are merge ranks, which cannot be meaningfully summed, so a transition scores 0 if BPE merging
would keep the piece separate from the previous one and is disallowed otherwise. Exactly one valid path remains,
and it is the segmentation that the model was trained with.
"""

import math
import os
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import sentencepiece_model_pb2

from yieldmap.llm.batches import iter_chunks, get_utf8_buffers

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
# A task clears its segmentation cache or its pair-check cache once that cache uses this much memory.
_MAX_CACHE_BYTES = 24 << 20
_BYTES_PER_ENTRY = 120
_DECODE_BATCH_SIZE = 256


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. ``pieces`` maps each piece's text, with literal spaces, to its id and score.

    ``surfaces`` holds the bytes that each id decodes to, and ``byte_ids`` the fallback id for each byte value.
    """

    pieces: dict[str, tuple[int, float]]
    surfaces: list[bytes]
    byte_ids: list[int]
    scores_are_merge_ranks: bool
    adds_leading_space: bool = True


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a BPE or unigram ``.model`` file, defaulting to the one in the TOKENIZER_DIR directory.

    Only lossless models are supported: byte fallback must be enabled and normalisation disabled. The file is read
    on the machine that submits the job, and the vocabulary is serialised to the executors.
    """
    model_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )
    proto = sentencepiece_model_pb2.ModelProto.FromString(model_path.read_bytes())
    trainer = proto.trainer_spec
    normaliser = proto.normalizer_spec
    piece_types = proto.SentencePiece
    is_lossy = (
        normaliser.precompiled_charsmap
        or normaliser.remove_extra_whitespaces
        or not trainer.byte_fallback
    )
    has_special_pieces = any(
        piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for piece in proto.pieces
    )
    is_unsupported = has_special_pieces or trainer.treat_whitespace_as_suffix
    if (
        is_lossy
        or is_unsupported
        or trainer.model_type not in (trainer.BPE, trainer.UNIGRAM)
    ):
        raise ValueError(f"{model_path} is not a plain, lossless BPE or unigram model.")

    pieces = {}
    surfaces = [b""] * len(proto.pieces)
    byte_ids = [0] * 256
    for piece_id, piece in enumerate(proto.pieces):
        if piece.type == piece_types.NORMAL:
            text = piece.piece.replace(_SPACE_MARKER, " ")
            pieces[text], surfaces[piece_id] = (piece_id, piece.score), text.encode()
        elif piece.type == piece_types.BYTE:
            byte_value = int(piece.piece[1:-1], 16)
            byte_ids[byte_value], surfaces[piece_id] = piece_id, bytes([byte_value])
    return PieceModel(
        pieces,
        surfaces,
        byte_ids,
        trainer.model_type == trainer.BPE,
        normaliser.add_dummy_prefix,
    )


def encode_documents(
    documents: DataFrame, model: PieceModel, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each document's text into piece ids.

    Returns the ``keys``, ``piece_ids``, ``n_pieces`` and ``round_trip`` (whether the ids decode back to the text).
    Out-of-vocabulary characters fall back to bytes. So does U+2581, which SentencePiece itself would convert
    to a space. Control tokens such as ``<s>`` are treated as ordinary text.

    Null text yields null ids and empty text an empty list; both round-trip. Rows are encoded independently,
    even with null or duplicate keys. Very long texts are encoded in full, in linear time and using tens of
    bytes per character. Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(*keys, "text")
    schema = f"{texts.drop('text').schema.toDDL()}, piece_ids array<int>, n_pieces long, round_trip boolean"
    return texts.mapInArrow(partial(_encode_batches, model=model), schema)


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``piece_ids``, returning ``doc_id`` and ``text``. A null list decodes to null.

    Control, null and unknown ids are skipped. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    ids_df = encoded.select(
        col("doc_id").cast("long"), col("piece_ids").cast("array<int>")
    )
    return ids_df.mapInArrow(
        partial(_decode_batches, model=model), "doc_id long, text string"
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    encoder = _Encoder(model)
    decoder = _Decoder(model)
    for batch in iter_chunks(batches):
        texts = batch["text"]
        ids = encoder.encode(texts)
        yield pa.record_batch(
            {
                **{key: batch[key] for key in batch.column_names[:-1]},
                "piece_ids": ids,
                "n_pieces": pc.list_value_length(ids).fill_null(0).cast(pa.int64()),
                "round_trip": pc.equal(decoder.decode(ids), texts).fill_null(True),
            }
        )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    decoder = _Decoder(model)
    for batch in batches:
        for start in range(0, len(batch), _DECODE_BATCH_SIZE):
            rows = batch.slice(start, _DECODE_BATCH_SIZE)
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "text": decoder.decode(rows["piece_ids"])}
            )


class _Encoder:
    """Pre-tokenizes texts at boundaries that no piece can cross, and caches the segmentation of each pre-token."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.characters = {text for text in model.pieces if len(text) == 1}
        self.automaton = ahocorasick.Automaton()
        for text, (piece_id, score) in model.pieces.items():
            self.automaton.add_word(text, (len(text), text, piece_id, score))
        self.automaton.make_automaton()
        self.segmented: dict[str, bytes] = {}
        self.segmented_bytes = 0
        self.stays_apart: dict[int, bool] = {}
        self.histories: dict[str, list[tuple[float, str, str]]] = {}

        data, offsets = get_utf8_buffers(pa.array(list(model.pieces)))
        interior_offsets = np.delete(np.arange(len(data)), offsets[:-1])
        self.may_cut = np.ones((256, 256), bool)
        self.may_cut[data[interior_offsets - 1], data[interior_offsets]] = False
        self.may_cut[:, 0x80:0xC0] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        filled = texts.fill_null("").cast(pa.string())
        if self.model.adds_leading_space:
            filled = pc.if_else(
                pc.equal(filled, ""),
                filled,
                pc.binary_join_element_wise(" ", filled, ""),
            )
        data, offsets = get_utf8_buffers(filled)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.may_cut[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pretokens = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )

        dict_array = pretokens.dictionary_encode()
        packed = pa.array(
            map(self._packed_ids, dict_array.dictionary.to_pylist()), pa.large_binary()
        ).take(dict_array.indices)
        id_bytes, id_offsets = get_utf8_buffers(packed)
        list_offsets = (id_offsets[np.searchsorted(boundaries, offsets)] // 4).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            list_offsets, id_bytes.view(np.int32), mask=texts.is_null()
        )

    def _packed_ids(self, pretoken: str) -> bytes:
        packed = self.segmented.get(pretoken)
        if packed is None:
            if self.segmented_bytes >= _MAX_CACHE_BYTES:
                self.segmented, self.segmented_bytes = {}, 0
            if len(self.stays_apart) * _BYTES_PER_ENTRY >= _MAX_CACHE_BYTES:
                self.stays_apart.clear()
            packed = self.segmented[pretoken] = array(
                "i", self._ids(pretoken)
            ).tobytes()
            self.segmented_bytes += _BYTES_PER_ENTRY + len(pretoken) + len(packed)
        return packed

    def _ids(self, pretoken: str) -> list[int]:
        if self.characters.issuperset(pretoken):
            return self._viterbi(pretoken)
        ids = []
        for in_vocabulary, characters in groupby(
            pretoken, self.characters.__contains__
        ):
            run = "".join(characters)
            ids += (
                self._viterbi(run)
                if in_vocabulary
                else [self.model.byte_ids[byte] for byte in run.encode()]
            )
        return ids

    def _viterbi(self, text: str) -> list[int]:
        is_bpe = self.model.scores_are_merge_ranks
        pair_cache = self.stays_apart
        vocabulary_size = len(self.model.surfaces)
        best_scores = [0.0] + [-math.inf] * len(text)
        backpointers = [(0, "", -1, 0.0)] * len(best_scores)
        for position, piece in self.automaton.iter(text):
            end = position + 1
            start = end - piece[0]
            score = best_scores[start] if is_bpe else best_scores[start] + piece[3]
            if score > best_scores[end]:
                if is_bpe:
                    pair_key = backpointers[start][2] * vocabulary_size + piece[2]
                    is_valid_pair = pair_cache.get(pair_key)
                    if is_valid_pair is None:
                        is_valid_pair = pair_cache[pair_key] = self._merging_leaves(
                            backpointers[start][1], piece[1]
                        )
                    if not is_valid_pair:
                        continue
                best_scores[end], backpointers[end] = score, piece
        ids, end = [], len(text)
        while end:
            ids.append(backpointers[end][2])
            end -= backpointers[end][0]
        return ids[::-1]

    def _merging_leaves(self, left: str, right: str) -> bool:
        """Check whether BPE merging of ``left + right``, best rank and leftmost first, yields exactly these two pieces.

        Replays both pieces' merge histories together, and fails if a merge across their boundary would take priority.
        """
        right_history = self._history(right)
        if not left or not right_history:
            return bool(right_history)
        left_history, i, j = self._history(left), 0, 0
        while True:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_merge = self.model.pieces.get(left_suffix + right_prefix)
            if boundary_merge and left_rank > -boundary_merge[1] <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (rank, first part, last part) before each merge that builds ``piece``; empty if it is unreachable."""
        if piece not in self.histories:
            pieces = self.model.pieces
            parts = list(piece)
            states = []
            while merges := [
                (-pieces[a + b][1], i)
                for i, (a, b) in enumerate(pairwise(parts))
                if a + b in pieces
            ]:
                rank, i = min(merges)
                states.append((rank, parts[0], parts[-1]))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.histories[piece] = (
                [*states, (math.inf, piece, piece)] if len(parts) == 1 else []
            )
        return self.histories[piece]


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        self.surfaces = pa.array([*model.surfaces, b""], pa.large_binary())
        self.leading = " " if model.adds_leading_space else ""

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        empty_id = len(self.surfaces) - 1
        data, offsets = get_utf8_buffers(
            self.surfaces.take(np.where((ids >= 0) & (ids < empty_id), ids, empty_id))
        )
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        text_offsets = offsets[np.concatenate([[0], np.cumsum(lengths)])]
        texts = [
            data[a:b].tobytes().decode(errors="replace").removeprefix(self.leading)
            for a, b in pairwise(text_offsets)
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )
