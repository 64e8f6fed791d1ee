import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.samples import read_sample_rows, with_conflicting_columns
from yieldmap.llm import whitening
from yieldmap.llm.bidiagonal import dqds, compute_singular_vectors
from yieldmap.llm.queries import whitened_embeddings
from yieldmap.llm.whitening import Whitening, fit_whitening, identity_error, whitened

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
    [1.0, 2.0],
]


def make_matrix_with_singular_values(rng, values, rows=None):
    """Return a random matrix with the given singular values."""
    left, right = (
        np.linalg.qr(rng.normal(size=(size, len(values))))[0]
        for size in (rows or len(values), len(values))
    )
    return left * values @ right


def make_edge_case_matrices():
    rng = np.random.default_rng(1)
    glued_wilkinson = np.diag(np.tile(np.abs(np.arange(-5.0, 6.0)) + 1, 3)) + np.diag(
        np.tile([*[1.0] * 10, 1e-9], 3)[:-1], 1
    )
    return {
        "random": np.triu(rng.normal(size=(64, 64))) + 8 * np.eye(64),
        "single": np.array([[-3.0]]),
        "identity": np.eye(5),
        "all tied": make_matrix_with_singular_values(rng, np.ones(40)),
        "tied in groups": make_matrix_with_singular_values(
            rng, np.repeat([5.0, 2.0, 1.0], 10)
        ),
        "nearly tied": make_matrix_with_singular_values(rng, 1 + 1e-13 * np.arange(30)),
        "glued": glued_wilkinson,
        "graded": make_matrix_with_singular_values(rng, np.logspace(0, -11, 30)),
        "low rank": make_matrix_with_singular_values(
            rng, np.array([3.0, 2.0, *[0.0] * 10])
        ),
        "zero diagonal": np.diag([1.0, 2.0, 3.0], 1),
        "huge": 1e200 * rng.normal(size=(6, 6)),
        "zero": np.zeros((3, 3)),
    }


@pytest.mark.parametrize("name", make_edge_case_matrices())
def test_singular_values_and_vectors_match_dense_svd(name):
    matrix = make_edge_case_matrices()[name]
    singular_values, singular_vectors = compute_singular_vectors(matrix)
    scale = singular_values[0] or 1.0
    rank = singular_vectors.shape[1]
    assert singular_values / scale == pytest.approx(
        np.linalg.svd(matrix / scale, compute_uv=False), abs=1e-13
    )
    assert rank == np.linalg.matrix_rank(matrix)
    assert singular_vectors.T @ singular_vectors == pytest.approx(
        np.eye(rank), abs=1e-11
    )
    gram = (matrix / scale).T @ (matrix / scale)
    assert gram @ singular_vectors == pytest.approx(
        singular_vectors * (singular_values[:rank] / scale) ** 2, abs=1e-11
    )


def test_dqds_preserves_relative_accuracy_of_tiny_values():
    q = np.logspace(0, -200, 21)
    assert np.log(dqds(q, q[:-1])).sum() == pytest.approx(np.log(q).sum(), abs=1e-10)


def make_embeddings_df(spark, vectors, partitions=3):
    table = pa.table({"vec_id": pa.array(range(len(vectors)), pa.int64())})
    table = table.append_column("embedding", pa.array(vectors, pa.list_(pa.float64())))
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(partitions)
    )


def collect_whitened_vectors(embeddings, model):
    return [
        row[1]
        for row in sorted(
            embeddings.select("vec_id", whitened(col("embedding"), model)).collect()
        )
    ]


@pytest.mark.parametrize("partitions", [1, 20])
def test_whitens_embeddings_with_ill_conditioned_covariance(spark, partitions):
    vectors = 5 + 1000 * make_matrix_with_singular_values(
        np.random.default_rng(2), np.logspace(0, -9, 8), rows=500
    )
    embeddings = make_embeddings_df(spark, vectors.tolist(), partitions)
    model = fit_whitening(embeddings)
    assert model.variances == pytest.approx(
        np.linalg.svd(vectors - vectors.mean(axis=0))[1] ** 2 / 500, rel=1e-5, abs=0
    )
    assert np.cov(
        np.array(collect_whitened_vectors(embeddings, model)).T, bias=True
    ) == pytest.approx(np.eye(8), abs=1e-5)
    assert identity_error(embeddings, model) < 1e-5
    assert identity_error(
        make_embeddings_df(spark, (2 * vectors - 5).tolist()), model
    ) == pytest.approx(3, abs=1e-4)


def test_merges_factors_pairwise_when_over_size_limit(spark, monkeypatch):
    original_merge = whitening._merge_factors

    def merge_at_most_two(factors):
        assert len(factors) <= 2 * len(factors["row"][0])
        return original_merge(factors)

    monkeypatch.setattr(whitening, "_NUMBERS_PER_MERGE", 1)
    monkeypatch.setattr(whitening, "_merge_factors", merge_at_most_two)
    vectors = np.random.default_rng(5).normal(size=(90, 4))
    model = fit_whitening(make_embeddings_df(spark, vectors.tolist(), partitions=5))
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1], rel=1e-12
    )


def test_invalid_vectors_are_excluded_and_equal_variance_components_are_orthogonal(
    spark,
):
    corners = [[x, y, 0.1] for x in (-1.0, 1.0) for y in (-1.0, 1.0)] * 3
    embeddings = make_embeddings_df(spark, corners + INVALID_VECTORS)
    model = fit_whitening(embeddings)
    actual = collect_whitened_vectors(embeddings, model)
    assert (model.count, model.explained.tolist()) == (12, pytest.approx([0.5, 0.5]))
    assert np.cov(np.array(actual[:12]).T, bias=True) == pytest.approx(np.eye(2))
    assert actual[12:] == [None] * len(INVALID_VECTORS)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[0.1, 0.7]] * 7])
def test_zero_variance_yields_no_components(spark, vectors):
    embeddings = make_embeddings_df(spark, vectors)
    model = fit_whitening(embeddings)
    assert (model.components, identity_error(embeddings, model)) == (0, 0)


@pytest.mark.parametrize("rows", [0, 1, 30])
def test_model_save_and_load_round_trips_exactly(spark, tmp_path, rows):
    model = fit_whitening(
        make_embeddings_df(
            spark, np.random.default_rng(4).normal(size=(rows, 5)).tolist()
        ),
        components=3,
    )
    model.save(spark, str(tmp_path / "model"))
    loaded = Whitening.load(spark, str(tmp_path / "model"))
    assert all(
        np.array_equal(value, getattr(loaded, name))
        for name, value in vars(model).items()
    )


def assert_matches_eigenvectors(actual, rows):
    finite_rows = [
        row
        for row in rows
        if row["embedding"] and np.isfinite(np.array(row["embedding"], float)).all()
    ]
    quantised = {
        row["vec_id"]: np.floor(256 * np.array(row["embedding"])).astype(np.int64)
        for row in finite_rows
    }
    distinct_vectors = np.unique(list(quantised.values()), axis=0)
    n = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0)
    variances, eigenvectors = (
        part[..., ::-1]
        for part in np.linalg.eigh(np.cov(distinct_vectors.T, bias=True))
    )
    eigenvectors = eigenvectors * np.sign(
        [vector[np.abs(vector).argmax()] for vector in eigenvectors.T]
    )
    assert sorted(row[:2] for row in actual) == [
        (vec_id, k + 1)
        for vec_id in sorted(quantised)
        for k in range(min(4, len(sums)))
    ]
    for row in actual:
        x, k = quantised[row.vec_id], row.component - 1
        assert (row.n, row.deviation) == (n, ((n * x - sums) ** 2).sum())
        assert row.whitened == pytest.approx(
            (x - sums / n) @ eigenvectors[:, k] / math.sqrt(variances[k]), abs=1e-10
        )
        assert (
            row.explained == pytest.approx(variances[k] / variances.sum(), rel=1e-12)
            and row.identity_error < 1e-12
        )


def test_sample_embeddings_match_eigendecomposition(spark, data_dir):
    assert_matches_eigenvectors(
        whitened_embeddings(spark, data_dir).collect(),
        read_sample_rows(data_dir, "embeddings"),
    )


def test_report_counts_duplicates_once_and_handles_empty_input(spark, tmp_path):
    vectors = [
        *np.random.default_rng(3).normal(size=(20, 3)).tolist(),
        *[[4.0, -0.0, 1.0]] * 30,
        None,
        *INVALID_VECTORS[2:5],
    ]
    table = pa.table(
        {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert_matches_eigenvectors(
        whitened_embeddings(spark, str(tmp_path)).collect(), table.to_pylist()
    )
    pq.write_table(table[:0], tmp_path / "embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).count() == 0
