import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.samples import (
    collect_by_id,
    compute_reference_components,
    with_conflicting_columns,
)
from yieldmap.llm.embeddings import SearchSettings, cluster_embeddings
from yieldmap.llm.queries import embedding_duplicates

SCHEMA = "vec_id long, embedding array<float>"
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 32,
    [0.0] * 32,
    [1.0, None],
    [1.0, None],
    [math.nan] * 32,
    [math.inf] * 32,
    [math.inf] * 32,
]


def expected_groups(vectors):
    matrix = np.array(vectors, np.float32).astype(float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (matrix @ matrix.T >= 0.9) & ~np.eye(len(matrix), dtype=bool)
    component_ids = compute_reference_components(
        range(len(matrix)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return {
        n: (int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
        for n in range(len(matrix))
    }


def actual_groups(df, **kwargs):
    return {
        n: tuple(row.values())[1:]
        for n, row in collect_by_id(cluster_embeddings(df, **kwargs), "vec_id").items()
    }


def test_finds_all_edges_in_clusters_larger_than_window(spark):
    rng = np.random.default_rng(4)
    vectors = [*rng.normal(size=(300, 32))]
    for cluster_size, noise in [(200, 0.05), (150, 0.3), (20, 0.0), *[(2, 0.3)] * 30]:
        vectors += [
            *(rng.normal(size=32) + noise * rng.normal(size=(cluster_size, 32)))
        ]
    vectors = rng.permutation(vectors).tolist()
    df = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(vectors + INVALID_VECTORS)), SCHEMA)
    )
    expected = expected_groups(vectors) | {
        n: (0, n, True)
        for n in range(len(vectors), len(vectors) + len(INVALID_VECTORS))
    }
    assert (
        actual_groups(df, settings=SearchSettings(window=16, recall=0.9999)) == expected
    )


def test_high_recall_near_similarity_threshold(spark):
    rng = np.random.default_rng(5)
    anchors, orthogonal = rng.normal(size=(2, 1500, 64))
    orthogonal -= (
        anchors
        * ((orthogonal * anchors).sum(axis=1) / (anchors * anchors).sum(axis=1))[
            :, None
        ]
    )
    anchors, orthogonal = (
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        for matrix in (anchors, orthogonal)
    )
    cosines = np.repeat([0.901, 0.899], [1000, 500])[:, None]
    vectors = np.concatenate(
        [anchors, cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal]
    ).tolist()
    actual = actual_groups(
        spark.createDataFrame(list(enumerate(vectors)), SCHEMA),
        settings=SearchSettings(window=32),
    )
    assert sum(actual[1500 + n] == (1, n, False) for n in range(1000)) >= 970
    assert all(actual[1500 + n][0] == 0 for n in range(1000, 1500))


def make_vectors_with_dense_region(n_vectors, n_pairs):
    """Generate vectors of which a third have a pairwise cosine similarity of about 0.8.

    Each of the last ``n_pairs`` vectors has similarity 0.901 to its counterpart in the first ``n_pairs``.
    """
    rng = np.random.default_rng(6)

    def rotate_to_cosine(anchors, cosine):
        orthogonal = rng.normal(size=anchors.shape)
        orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
        return cosine * anchors + math.sqrt(
            1 - cosine**2
        ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)

    dense = rotate_to_cosine(
        np.tile(np.eye(128)[0], (n_vectors // 3 - n_pairs, 1)), math.sqrt(0.8)
    )
    return np.concatenate(
        [
            dense,
            rng.normal(size=(n_vectors - n_vectors // 3, 128)),
            rotate_to_cosine(dense[:n_pairs], 0.901),
        ]
    ).tolist()


def test_finds_duplicates_in_dense_region_below_threshold(spark):
    vectors = make_vectors_with_dense_region(6000, 400)
    expected = expected_groups(vectors)
    actual = actual_groups(
        spark.createDataFrame(list(enumerate(vectors)), SCHEMA),
        settings=SearchSettings(window=16),
    )
    duplicate_ids = [
        n for n, (_, _, is_canonical) in expected.items() if not is_canonical
    ]
    assert len(duplicate_ids) >= 400
    assert sum(actual[n] == expected[n] for n in duplicate_ids) >= 0.98 * len(
        duplicate_ids
    )
    assert all(actual[n] == row for n, row in expected.items() if row[0] == 0)


def test_recall_in_dense_region_with_default_settings(spark, tmp_path):
    vectors = pa.array(
        make_vectors_with_dense_region(60_000, 400), pa.list_(pa.float32())
    )
    pq.write_table(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors}),
        tmp_path / "embeddings.parquet",
    )
    actual = collect_by_id(embedding_duplicates(spark, str(tmp_path)), "vec_id")
    recall = np.mean(
        [
            actual[59_600 + n]["component_id"] == actual[n]["component_id"]
            for n in range(400)
        ]
    )
    assert recall >= 0.97


def test_handles_skew_from_one_large_near_duplicate_cluster(spark, many_partitions):
    rng = np.random.default_rng(7)
    noise = rng.choice([0.01, 0.1, 0.35], (1000, 1), p=[0.6, 0.3, 0.1]) * rng.normal(
        size=(1000, 64)
    )
    vectors = np.concatenate(
        [rng.normal(size=(2000, 64)), rng.normal(size=64) + noise]
    ).tolist()
    df = spark.createDataFrame(list(enumerate(vectors)), SCHEMA)
    assert actual_groups(df, settings=SearchSettings(window=32)) == expected_groups(
        vectors
    )


def test_matches_only_equal_dimensions_and_deduplicates_ids(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 0.0, 0.0]),
        (3, [2.0, 0.1]),
        (3, [2.0, 0.1]),
        (None, [1.0, 0.0]),
    ]
    assert actual_groups(spark.createDataFrame(rows, SCHEMA)) == {
        1: (1, 1, True),
        2: (0, 2, True),
        3: (1, 1, False),
    }


def test_empty_input_returns_no_rows(spark):
    assert actual_groups(spark.createDataFrame([], SCHEMA)) == {}
