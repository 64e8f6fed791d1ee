import os
import random

import pytest
import sentencepiece

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_sample_rows,
    with_conflicting_columns,
)
from yieldmap.llm.pieces import (
    DEFAULT_MODEL_FILE,
    PieceModel,
    decode_documents,
    encode_documents,
    load_piece_model,
)
from yieldmap.llm.queries import piece_ids


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL_FILE}"
    )


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark, library):
    rng, model = random.Random(10), load_piece_model()
    fragments = [
        *rng.sample(sorted(model.pieces), 3000),
        *[" ", "  ", "\n", "a", "-", "=", "<s>", "<0x41>", "\U0010fffd", "\0"] * 200,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" " * n + "a" for n in range(40)),
        *("".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1500)),
    ]
    texts.append("a literal ▁ mark")
    encoded_df = encode_documents(
        with_conflicting_columns(make_documents_df(spark, texts)), model
    )
    encoded = collect_by_id(encoded_df)
    decoded = collect_by_id(decode_documents(encoded_df, model))
    for doc_id, text in enumerate(texts):
        assert encoded[doc_id]["round_trip"] and decoded[doc_id]["text"] == text
        if "▁" not in (text or ""):
            assert encoded[doc_id]["piece_ids"] == (
                None if text is None else library.encode(text)
            ), text


def test_sample_documents_match_sentencepiece(spark, data_dir, library):
    actual = collect_by_id(piece_ids(spark, data_dir))
    for document in read_sample_rows(data_dir, "documents"):
        expected_ids = library.encode(document["text"])
        row = actual[document["doc_id"]]
        assert (row["piece_ids"], row["n_pieces"], row["round_trip"]) == (
            expected_ids,
            len(expected_ids),
            True,
        )


def test_unigram_model_selects_highest_scoring_segmentation(spark):
    rng = random.Random(11)
    tokens = ["a", "b", " ", "ab", "ba", "aa", "aba", "bab", "a b", " a", "abab"]
    pieces = {token: (256 + i, -rng.uniform(1, 5)) for i, token in enumerate(tokens)}
    surfaces = [
        *(bytes([byte]) for byte in range(256)),
        *(token.encode() for token in tokens),
    ]
    model = PieceModel(
        pieces,
        surfaces,
        list(range(256)),
        scores_are_merge_ranks=False,
        adds_leading_space=False,
    )

    def best_score(text):
        scores = (
            score + best_score(text[len(token) :])
            for token, (_, score) in pieces.items()
            if text.startswith(token)
        )
        return max(scores, default=0.0)

    texts = ["".join(rng.choices("aab ", k=rng.randint(1, 11))) for _ in range(100)]
    for doc_id, row in collect_by_id(
        encode_documents(make_documents_df(spark, texts), model)
    ).items():
        assert row["round_trip"]
        assert sum(
            pieces[tokens[piece_id - 256]][1] for piece_id in row["piece_ids"]
        ) == pytest.approx(best_score(texts[doc_id]))


def test_decode_skips_control_and_invalid_ids(spark, library):
    ids = [1, *library.encode("hi"), None, -5, 10**6, library.piece_to_id("<0xFF>"), 2]
    encoded_df = spark.createDataFrame([(1, ids)], "doc_id long, piece_ids array<int>")
    assert decode_documents(encoded_df, load_piece_model()).first().text == "hi�"


def test_preserves_row_count_with_duplicate_or_null_ids(spark):
    model = load_piece_model()
    assert (
        encode_documents(
            make_documents_df(spark, ["", "", None], [1, 1, None]), model
        ).count()
        == 3
    )
    assert encode_documents(make_documents_df(spark, []), model).count() == 0
