import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    compute_reference_components,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    tokenize_words,
)
from yieldmap.llm import jaccard
from yieldmap.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from yieldmap.llm.queries import jaccard_components
from yieldmap.llm.shingles import prefix_signatures


def meets_jaccard_threshold(a, b, percent):
    overlap = len(a & b)
    return overlap > 0 and 100 * overlap >= percent * (len(a) + len(b) - overlap)


def build_shingle_set(text, width):
    words = tokenize_words(text, lower=True)
    return {
        " ".join(words[k : k + width])
        for k in range(max(len(words) - width + 1, bool(words)))
    }


def expected_groups(texts, width, percent):
    shingles = {n: build_shingle_set(text, width) for n, text in texts.items()}
    component_ids = compute_reference_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if meets_jaccard_threshold(shingles[a], shingles[b], percent)
        ],
    )
    return {
        n: {
            "doc_id": n,
            "n_shingles": len(shingles[n]),
            "component_id": component_ids[n],
        }
        for n in shingles
    }


def apply_random_edits(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choice(
            [[], [generate_text(rng, 1)], ["common"]]
        )
    return " ".join(words)


def make_near_duplicate_groups(rng, edits):
    """Generate near-duplicate groups with similarities on both sides of the threshold. Some share a passage."""
    texts = [*EDGE_CASE_TEXTS, "ONE", "one two", "one  two", None]
    shared_passage = generate_text(rng, 60)
    for length, group_size in [(20, 10), (64, 30), (70, 120), (130, 40), (1000, 8)]:
        base = (
            f"{shared_passage} {generate_text(rng, length)}"
            if length > 64
            else generate_text(rng, length)
        )
        texts += [
            apply_random_edits(rng, base, rng.randint(0, edits * length // 64))
            for _ in range(group_size)
        ]
    chained_text = generate_text(rng, 100)
    for _ in range(25):
        texts.append(chained_text := apply_random_edits(rng, chained_text, 1))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [1, 30, 50, 80, 90, 100])
def test_similar_sets_agree_on_first_shared_signature_and_it_bounds_overlap(percent):
    rng = random.Random(percent)
    universe, sets = [rng.getrandbits(63) for _ in range(150)], []
    for size in (1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 64, 100):
        base = set(rng.sample(universe, size))
        sets += [
            base ^ set(rng.sample(universe, rng.randint(0, size // 5 + 1))) or base
            for _ in range(12)
        ]
    frequency = Counter(token for tokens in sets for token in tokens)
    signatures = [
        prefix_signatures(
            len(tokens),
            sorted((frequency[t], t) for t in tokens if frequency[t] > 1),
            percent,
            (8, 20),
        )
        for tokens in sets
    ]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if meets_jaccard_threshold(sets[a], sets[b], percent)
    ]
    assert similar_pairs
    for a, b in similar_pairs:
        first_a, first_b = (
            next(filter(signatures[right].__contains__, signatures[left]))
            for left, right in ((a, b), (b, a))
        )
        assert first_a == first_b and min(
            signatures[a][first_a], signatures[b][first_a]
        ) >= len(sets[a] & sets[b])


@pytest.mark.parametrize(
    ("width", "percent", "limits"), [(3, 90, (4, 60)), (5, 80, (32, 2048))]
)
def test_clusters_match_brute_force(spark, width, percent, limits):
    texts = make_near_duplicate_groups(random.Random(width), edits=4)
    actual = collect_by_id(
        cluster_by_jaccard(
            with_conflicting_columns(make_documents_df(spark, texts)),
            width,
            percent,
            limits,
        )
    )
    assert actual == expected_groups(dict(enumerate(texts)), width, percent)


@pytest.mark.parametrize("members", [250, 1000])
def test_candidate_count_near_threshold_is_linear_in_documents_and_edges(
    spark, monkeypatch, members
):
    rng = random.Random(3)
    candidate_counts = []
    original_verify = jaccard._verified
    base = generate_text(rng, 200)
    texts = [apply_random_edits(rng, base, rng.randint(3, 7)) for _ in range(members)]
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda pairs, *args: candidate_counts.append(pairs.count())
        or original_verify(pairs, *args),
    )
    monkeypatch.setattr(jaccard, "_PARTNERS_PER_LANE", 50)
    assert collect_by_id(
        cluster_by_jaccard(make_documents_df(spark, texts))
    ) == expected_groups(dict(enumerate(texts)), 5, 80)
    n_edges = sum(
        meets_jaccard_threshold(a, b, 80)
        for a, b in combinations([build_shingle_set(text, 5) for text in texts], 2)
    )
    assert candidate_counts[-1] <= members + n_edges


def test_pivot_candidate_pairs_are_deduplicated_across_buckets(spark, monkeypatch):
    rng = random.Random(4)
    candidates = []
    original_verify = jaccard._verified
    base = generate_text(rng, 400)
    texts = [apply_random_edits(rng, base, 2) for _ in range(200)]
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda pairs, *args: candidates.append(pairs.collect())
        or original_verify(pairs, *args),
    )
    assert collect_by_id(
        cluster_by_jaccard(make_documents_df(spark, texts))
    ) == expected_groups(dict(enumerate(texts)), 5, 80)
    assert len(candidates[0]) == len(set(candidates[0])) > 0


def test_sample_document_clusters_match_brute_force(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(data_dir, "documents")
    }
    assert collect_by_id(jaccard_components(spark, data_dir)) == expected_groups(
        texts, 3, 90
    )


def test_drop_near_duplicates_keeps_lowest_id_and_preserves_columns(spark):
    text = generate_text(random.Random(1), 200)
    documents = with_conflicting_columns(
        make_documents_df(
            spark,
            [text, text + " more", text, text, None, None, "x"],
            [7, 3, 9, 9, 1, 2, None],
        )
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns and collect_by_id(
        deduplicated_df
    ).keys() == {1, 2, 3}


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_jaccard(make_documents_df(spark, [])).count() == 0
