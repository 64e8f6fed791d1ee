"""Tests for the corpus pipeline. The email address used here is synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    tokenize_words,
)
from yieldmap.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from yieldmap.workspace import stored


def collect_stage_outputs(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, with_conflicting_columns(docs), data_dir), name)
        assert docs.columns == DOCUMENT_COLUMNS or name == "sentencepiece"
        yield docs.collect()


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    good_ids = {
        label["doc_id"]
        for label in read_sample_rows(data_dir, "labels")
        if label["quality"] == 1
    }
    words = [
        word
        for row in read_sample_rows(data_dir, "documents")
        if row["doc_id"] in good_ids
        for word in row["text"].split(" ")
    ]
    clean_text = " ".join(random.Random(1).sample(words, 400))
    injected_texts = [
        f"{clean_text} jo@example.org",
        f"{clean_text} again",
        "BUY!! NOW!! " * 100,
        *EDGE_CASE_TEXTS[:3],
        clean_text,
        clean_text,
    ]
    injected_df = make_documents_df(
        spark,
        injected_texts,
        [-9, -8, -7, -6, -5, -4, -8, None],
        [None] * len(injected_texts),
    )
    documents = read_corpus_table(spark, data_dir, "documents").unionByName(injected_df)

    filtered, deduplicated, sanitised, mixed, encoded = collect_stage_outputs(
        spark, documents, data_dir
    )
    assert {row.doc_id for row in filtered} & set(range(-9, 0)) == {-9, -8}
    assert len(good_ids - {row.doc_id for row in filtered}) <= 0.02 * len(good_ids)
    assert {row.doc_id for row in deduplicated} & set(range(-9, 0)) == {-9}
    assert (
        len({row.text for row in deduplicated}) == len(deduplicated) == len(sanitised)
    )
    assert all(
        "@" not in row.text and row.n_chars == len(row.text) for row in sanitised
    )
    n_words_before, n_words_after = (
        sum(len(tokenize_words(row.text)) for row in rows)
        for rows in (sanitised, mixed)
    )
    assert abs(n_words_after - 1.5 * n_words_before) <= 11
    assert sorted(row.doc_id for row in encoded) == sorted(row.doc_id for row in mixed)
    assert all(row.round_trip for row in encoded)
    assert len({(row.doc_id, row.epoch) for row in encoded}) == len(encoded)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_long_text_among_edge_case_rows(spark, data_dir, name):
    long_text = generate_text(random.Random(2), 200_000)
    docs = make_documents_df(
        spark,
        [long_text, *EDGE_CASE_TEXTS, "twice", "twice"],
        [-1, None, *range(-8, -1), -9, -9],
    )
    rows = (
        dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
        .filter("doc_id = -1")
        .collect()
    )
    assert (
        rows[0].round_trip
        if name == "sentencepiece"
        else long_text in [row.text for row in rows]
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch
):
    input_counts = []

    def halve_rows(spark, docs, data_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise ConnectionError("lost")
        return docs.limit(input_counts[-1] // 2)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", halve_rows), ("second", halve_rows)]
    )
    with pytest.raises(ConnectionError):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    assert (
        corpus_pipeline.run(spark, data_dir, str(tmp_path)).count()
        == input_counts[0] // 4
    )
    assert input_counts[1:] == [input_counts[0] // 2] * 2


def test_empty_corpus_returns_no_rows(spark, data_dir, tmp_path):
    for table_name in ("documents", "labels"):
        read_corpus_table(spark, data_dir, table_name).limit(0).write.parquet(
            str(tmp_path / f"{table_name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
