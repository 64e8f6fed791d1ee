import random
from collections import Counter

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    tokenize_words,
)
from yieldmap.llm.queries import repetition_rules
from yieldmap.llm.repetition import RepetitionRules, check_repetition


def find_repeated_ngram_positions(words, ngram_size):
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(ngram_size)
    }


def assert_repetition_metrics(row, text):
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    n_repeat_words = len(find_repeated_ngram_positions(words, 3))
    assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
    assert row["n_symbols"] == sum(character in "#*$%&|<>" for character in text or "")
    assert (row["n_dup_lines"], row["n_repeat_words"]) == (
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    assert row["base_failed"] == (
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    )
    assert not (row["kept"] and row["base_failed"])


def test_repeats_match_brute_force_ngram_search(spark):
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(rng.choices("ab#"[: rng.randint(1, 3)], k=rng.randint(0, 70)))
            for _ in range(300)
        ),
    ]
    actual = collect_by_id(
        check_repetition(
            with_conflicting_columns(make_documents_df(spark, texts)),
            RepetitionRules(min_repeat_words=5),
        )
    )
    for doc_id, text in enumerate(texts):
        words, row = tokenize_words(text), actual[doc_id]
        assert_repetition_metrics(row, text)
        assert row["longest_repeat"] == max(
            (
                k
                for k in range(1, len(words))
                if find_repeated_ngram_positions(words, k)
            ),
            default=0,
        )
        span_positions = [
            position
            for span in row["repeat_spans"]
            for position in range(span["start"], span["end"])
        ]
        assert span_positions == sorted(find_repeated_ngram_positions(words, 5))


def test_each_threshold_rejects_independently(spark):
    rng = random.Random(9)
    short_repeat, filler = (
        " ".join(f"{letter}{i:03}" for i in range(length))
        for letter, length in [("s", 22), ("b", 52)]
    )
    long_repeat = generate_text(rng, 600)
    texts = [
        generate_text(rng, 100),
        f"{short_repeat} {filler} {short_repeat}",
        f"{long_repeat} {generate_text(rng, 9000)} {long_repeat}",
        "same " * 200_000,
    ]
    actual = collect_by_id(check_repetition(make_documents_df(spark, texts)))
    assert [actual[doc_id]["base_failed"] for doc_id in range(4)] == [
        False,
        False,
        False,
        True,
    ]
    assert [actual[doc_id]["kept"] for doc_id in range(4)] == [
        True,
        False,
        False,
        False,
    ]
    assert actual[3]["longest_repeat"] == 199_999


def test_repetition_rules_on_sample_documents(spark, data_dir):
    actual = collect_by_id(repetition_rules(spark, data_dir))
    for document in read_sample_rows(data_dir, "documents"):
        assert_repetition_metrics(actual[document["doc_id"]], document["text"])
    good_rows = [
        actual[label["doc_id"]]
        for label in read_sample_rows(data_dir, "labels")
        if label["quality"] == 1
    ]
    assert sum(row["kept"] for row in good_rows) >= 0.98 * sum(
        not row["base_failed"] for row in good_rows
    )


def test_preserves_row_count_with_duplicate_or_null_ids(spark):
    assert (
        check_repetition(
            make_documents_df(spark, ["a", "a", None], [1, 1, None])
        ).count()
        == 3
    )
    assert check_repetition(make_documents_df(spark, [None, " "])).count() == 2
    assert check_repetition(make_documents_df(spark, [])).count() == 0
