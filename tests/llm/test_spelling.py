"""Tests for spelling normalisation. The misspellings used here are intentional."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    make_documents_df,
    with_conflicting_columns,
)
from yieldmap.llm.spelling import (
    VariantSettings,
    _assign_buckets,
    extract_words,
    normalise_spelling,
    group_spelling_variants,
)


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def expected_groups(words, settings):
    raw_counts = Counter(
        word for word in words if len(word or "") >= settings.min_length
    )
    counts = {
        word: count for word, count in raw_counts.items() if count >= settings.min_count
    }
    rows = {}
    for word, count in counts.items():
        neighbours = sorted(
            (-counts[other], other)
            for other in counts
            if is_one_edit_apart(word, other)
        )
        form = (
            neighbours[0][1]
            if neighbours and -neighbours[0][0] >= settings.dominance * count
            else None
        )
        rows[word] = {
            "word": word,
            "form": form,
            "root": word,
            "n": count,
            "n_near": len(neighbours),
            "form_n": counts.get(form),
        }
    for row in rows.values():
        while rows[row["root"]]["form"]:
            row["root"] = rows[row["root"]]["form"]
    return rows


def make_occurrences_df(spark, words):
    return spark.createDataFrame(
        pa.table({"word": pa.array(words, pa.string())})
    ).repartition(3)


@pytest.mark.parametrize("block_words", [3, 256])
def test_groups_match_brute_force_pairwise_comparison(spark, block_words):
    rng = random.Random(11)
    vocabulary = [
        "".join(rng.choices("aab😀é", k=rng.randint(1, 7))) for _ in range(900)
    ]
    words = [
        word for word in vocabulary for _ in range(rng.choice([1, 1, 2, 2, 5, 12, 30]))
    ]
    settings = VariantSettings(min_length=1, dominance=2, block_words=block_words)
    assert collect_by_id(
        group_spelling_variants(make_occurrences_df(spark, words), settings), "word"
    ) == expected_groups(words, settings)


def test_resolves_variant_chains_to_root_and_breaks_ties_lexicographically(spark):
    counts = {
        "spelling": 2000,
        "speling": 200,
        "spelinx": 20,
        "spalinx": 2,
        "tiedwordb": 20,
        "tiedworda": 20,
    }
    counts |= {
        "tiedword": 2,
        "almosttt": 19,
        "almostt": 2,
        "onlyonce": 1,
        "short": 50,
        None: 3,
        "": 3,
    }
    occurrences_df = make_occurrences_df(
        spark, list(Counter(counts).elements())
    ).withColumns({"n": lit("x"), "low": lit("y")})
    assert {
        word: tuple(row.values())[1:]
        for word, row in collect_by_id(
            group_spelling_variants(occurrences_df), "word"
        ).items()
    } == {
        "spelling": (None, "spelling", 2000, 1, None),
        "speling": ("spelling", "spelling", 200, 2, 2000),
        "spelinx": ("speling", "spelling", 20, 2, 200),
        "spalinx": ("spelinx", "spelling", 2, 1, 20),
        "tiedworda": (None, "tiedworda", 20, 2, None),
        "tiedwordb": (None, "tiedwordb", 20, 2, None),
        "tiedword": ("tiedworda", "tiedworda", 2, 2, 20),
        "almosttt": (None, "almosttt", 19, 1, None),
        "almostt": (None, "almostt", 2, 1, None),
    }


def test_handles_edge_case_and_very_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 69_999,
        "x" * 69_998,
        "ÉCOLIERS écoliers4Écoliers",
    ] * 2
    documents = with_conflicting_columns(
        make_documents_df(spark, texts, [None, 1, 1, *range(len(texts) - 3)])
    )
    words = [
        word for text in texts for word in re.findall("[a-zÀ-ÿ]+", ascii_lower(text))
    ]
    assert Counter(row.word for row in extract_words(documents).collect()) == Counter(
        words
    )
    actual = collect_by_id(group_spelling_variants(extract_words(documents, 7)), "word")
    assert (
        actual == expected_groups(words, VariantSettings())
        and actual["x" * 69_999]["n_near"] == 2
    )


def test_bucket_size_is_bounded_for_words_with_long_common_prefix(spark):
    rng = random.Random(12)
    words = {
        "sharedbeginning" + "".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)
    }
    bucketed_df = _assign_buckets(
        make_occurrences_df(spark, list(words)).withColumn("n", lit(2)),
        VariantSettings(block_words=64),
    )
    assert (
        bucketed_df.groupBy("length", "low", "high", "bucket")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 64
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        group_spelling_variants(extract_words(make_documents_df(spark, []))).count()
        == 0
    )


def test_rejects_dominance_that_allows_cycles():
    with pytest.raises(ValueError, match="exceed 1"):
        VariantSettings(dominance=1)


def test_normalisation_replaces_only_variants_and_preserves_case(
    spark, many_partitions
):
    expected = {
        "apartment " * 90_000 + "apartmnt": "apartment " * 90_000 + "apartment",
        "Apartmnt, APARTMNT\n😀apartmnt_2 apartmnts": "Apartment, APARTMENT\n😀apartment_2 apartmnts",
        "(appartment appartment)": "(apartment apartment)",
        **{text: text for text in [None, "", "a rare apartmint stays"]},
    }
    documents = make_documents_df(
        spark, [*expected, "", "no id"], [*range(len(expected)), 1, None]
    )
    documents = with_conflicting_columns(documents).withColumn("changes", lit("kept"))
    groups_df = group_spelling_variants(extract_words(documents))
    normalised_df = normalise_spelling(documents, groups_df)
    assert normalised_df.columns == documents.columns
    assert [
        (row.text, row.changes)
        for row in sorted(normalised_df.collect(), key=lambda row: row.doc_id)
    ] == [(text, "kept") for text in expected.values()]
    assert {
        row.text for row in normalise_spelling(documents, groups_df.limit(0)).collect()
    } == set(expected)
    assert normalise_spelling(documents.limit(0), groups_df).isEmpty()
