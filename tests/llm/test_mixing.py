import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from yieldmap.llm.mixing import apply_mix, plan_mix, weights_from_table
from yieldmap.llm.queries import build_mix_plan

_RNG = random.Random(7)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(_RNG, _RNG.randint(1, 60)) for _ in range(200)),
    "long " * 5000,
]
_RANDOM_SOURCES = _RNG.choices(
    ["hot", "Zeta", "alpha", "～", "😀", None], [20, 1, 3, 3, 1, 2], k=len(TEXTS) - 4
)
SOURCES = [*["blank"] * 3, *_RANDOM_SOURCES, "hot"]


def expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights, capped = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}, set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[name] for name in capped
        )
        words_per_weight = remaining_budget / sum(
            weights[name] for name in names if name not in capped
        )
        targets = {
            name: (
                2 * sizes[name] if name in capped else weights[name] * words_per_weight
            )
            for name in names
        }
        over_cap = {name for name in names if targets[name] > 2 * sizes[name]}
        if not over_cap:
            return targets
        capped |= over_cap


@pytest.fixture(scope="module")
def documents(spark):
    return with_conflicting_columns(make_documents_df(spark, TEXTS, sources=SOURCES))


def test_each_source_meets_word_target_regardless_of_partitioning(
    spark, documents, request
):
    plan = collect_by_id(build_mix_plan(documents))
    sizes, sampled_words = Counter(), Counter()
    for n, (text, source) in enumerate(zip(TEXTS, SOURCES, strict=True)):
        assert plan[n]["size"] == len(tokenize_words(text))
        assert 0 <= plan[n]["taken"] <= 2 * plan[n]["size"]
        sizes[source] += plan[n]["size"]
        sampled_words[source] += plan[n]["taken"]
    targets = expected_targets(sizes)
    for n, source in enumerate(SOURCES):
        assert (plan[n]["source_size"], plan[n]["target"]) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_words[source] - targets[source]) <= 0.5

    request.getfixturevalue("many_partitions")
    assert collect_by_id(build_mix_plan(documents.repartition(5))) == plan


def test_plan_matches_sequential_sampling_in_hash_order(documents):
    plan = collect_by_id(build_mix_plan(documents))
    sampled_words = Counter()
    ordered_ids = [
        row.doc_id
        for row in documents.orderBy(xxhash64("doc_id", lit(0)))
        .select("doc_id")
        .collect()
    ]
    for source in set(SOURCES):
        doc_ids = [n for n in ordered_ids if SOURCES[n] == source]
        budget = int(plan[doc_ids[0]]["target"] + 0.5)
        for n in doc_ids * 2:
            n_words = min(budget, len(tokenize_words(TEXTS[n])))
            sampled_words[n], budget = sampled_words[n] + n_words, budget - n_words
    assert {n: row["taken"] for n, row in plan.items()} == sampled_words


def test_mixed_corpus_word_counts_match_plan(documents):
    plan = build_mix_plan(documents)
    mixed_df = apply_mix(documents, plan)
    word_counts = Counter()
    assert mixed_df.columns == documents.columns
    for row in mixed_df.collect():
        assert TEXTS[row.doc_id].startswith(row.text) and row.epoch in (0, 1)
        word_counts[row.doc_id] += len(tokenize_words(row.text))
    assert word_counts == {
        n: row["taken"] for n, row in collect_by_id(plan).items() if row["taken"]
    }


def test_truncates_long_text_and_excludes_unweighted_source(spark):
    documents = make_documents_df(
        spark, ["word " * 40_000, "word " * 40_000, "other"], [1, 1, 2], ["a", "a", "b"]
    )
    weights_df = spark.createDataFrame([("a", 3.0)], "source string, weight double")
    (row,) = apply_mix(
        documents, plan_mix(documents, weights_from_table(weights_df), total_share=0.75)
    ).collect()
    assert (row.doc_id, len(tokenize_words(row.text))) == (1, 30_001)


def test_empty_input_returns_no_rows(spark):
    documents = make_documents_df(spark, [])
    assert apply_mix(documents, build_mix_plan(documents)).count() == 0
