"""PCA whitening: centre, rotate and scale embeddings so that their covariance is the identity.

The covariance matrix is never formed, since that would square the condition number. Each task reduces its centred
rows, block by block, to the R factor of their QR decomposition, and the factors are merged by tree reduction.
The final factor has the same singular values and right singular vectors as the full matrix; ``bidiagonal``
computes them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    desc,
    floor,
    forall,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
)

from yieldmap.llm.batches import build_list_array
from yieldmap.llm.bidiagonal import compute_singular_vectors
from yieldmap.workspace import stored

_VALUES_PER_BLOCK = 1 << 18
# Budget of matrix elements per merge task. The resulting fan-in is clamped to between 2 and 16 factors.
_NUMBERS_PER_MERGE = 1 << 24


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on ``count`` vectors.

    ``variances`` holds all eigenvalues of the covariance matrix in descending order. The columns of ``directions``
    are the unit eigenvectors of the leading eigenvalues: the principal components.
    """

    count: int
    mean: np.ndarray
    variances: np.ndarray
    directions: np.ndarray

    @property
    def components(self) -> int:
        return self.directions.shape[1]

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances[: self.components] / self.variances.sum()

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model losslessly as a new Parquet table, so the same transform can be applied to new vectors."""
        model = (
            self.count,
            self.mean.tolist(),
            self.variances.tolist(),
            self.directions.T.tolist(),
        )
        schema = "count long, mean array<double>, variances array<double>, components array<array<double>>"
        spark.createDataFrame([model], schema).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        count, mean, variances, components = spark.read.parquet(path).first()
        directions = np.array(components).reshape(len(components), len(mean)).T
        return cls(
            count, np.array(mean), np.array(variances), np.ascontiguousarray(directions)
        )


def is_finite_vector(vector: Column) -> Column:
    """Return whether the vector is non-null and contains only finite values."""
    # Spark orders NaN above infinity.
    return vector.isNotNull() & forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )


def fit_whitening(embeddings: DataFrame, components: int | None = None) -> Whitening:
    """Fit a whitening model on the ``embedding`` column, keeping the top ``components`` (by default, all).

    Uses the population covariance. Zero-variance directions cannot be scaled and are excluded, so fewer than two
    vectors yield no components. For tied variances, an arbitrary orthonormal basis of their subspace is used.
    Only a square matrix of the embedding dimension is collected to the driver.

    Duplicate rows are all counted. Null, empty and non-finite vectors are dropped, as are those whose length
    differs from the most frequent one (ties go to the longest). Other columns are ignored.
    """
    vector = col("embedding")
    vectors = embeddings.select(vector.cast("array<double>")).filter(
        is_finite_vector(vector)
    )
    elements = vectors.select(
        size(vector).alias("length"), posexplode(vector).alias("place", "value")
    )
    means = elements.groupBy("length", "place").agg(
        F.count("*").alias("count"), avg("value").alias("mean")
    )
    mean_vector = sort_array(collect_list(struct("place", "mean")))["mean"].alias(
        "mean"
    )
    modal_length_stats = (
        means.groupBy("count", "length")
        .agg(mean_vector)
        .orderBy(desc("count"), desc("length"))
        .first()
    )
    if modal_length_stats is None:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)))

    count, length, mean = modal_length_stats
    factor = _compute_r_factor(vectors.filter(size(vector) == length), np.array(mean))
    singular_values, directions = compute_singular_vectors(factor[1:, 1:], components)
    return Whitening(
        count,
        mean + factor[0, 1:] / factor[0, 0],
        singular_values**2 / count,
        directions,
    )


def whitened(vector: Column, model: Whitening) -> Column:
    """Project the centred vector onto the model's components, scaling each to unit variance.

    Returns null if the vector is null, is not finite, or does not match the model's input dimension.
    """
    mean = model.mean
    projection = model.directions / np.sqrt(model.variances[: model.components])

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        is_valid = (
            pc.equal(pc.list_value_length(vectors), len(mean))
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        rows = _to_matrix(vectors.filter(is_valid), len(mean))
        is_finite = np.isfinite(rows).all(axis=1)
        is_valid[is_valid] = is_finite
        projected = build_list_array(
            ((rows[is_finite] - mean) @ projection).ravel(),
            is_valid * projection.shape[1],
        )
        return pc.if_else(is_valid, projected, None)

    return project(vector.cast("array<double>"))


def identity_error(embeddings: DataFrame, model: Whitening) -> float:
    """Return the maximum absolute difference between the whitened embeddings' covariance and the identity matrix.

    The embeddings need not be the training data. Returns 0 if there are no components or no rows.
    """
    if not model.components:
        return 0.0
    whitened_df = stored(
        embeddings.select(whitened(col("embedding"), model).alias("embedding")),
        "whitened",
    )
    factor = _compute_r_factor(whitened_df.dropna(), np.zeros(model.components))
    if not factor.any():
        return 0.0
    covariance_factor = factor[1:, 1:] / factor[0, 0]
    return float(
        np.abs(covariance_factor.T @ covariance_factor - np.eye(model.components)).max()
    )


def _compute_r_factor(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Return ``R`` from the QR decomposition of ``vectors - centre`` with a column of ones prepended.

    The ones column absorbs any residual mean left by rounding, so ``R[1:, 1:]`` is the factor of exactly centred rows.
    """
    factors = vectors.mapInArrow(
        partial(_reduce_blocks, centre=centre), "row array<double>"
    )
    factors = stored(factors.withColumn("part", spark_partition_id()), "factors")
    max_partition_id = factors.agg(F.max("part")).first()[0]
    width = len(centre) + 1
    fan_in = min(max(_NUMBERS_PER_MERGE // width**2, 2), 16)
    while max_partition_id:
        grouped = factors.withColumn("part", floor(col("part") / fan_in)).groupBy(
            "part"
        )
        factors = grouped.applyInArrow(_merge_factors, "row array<double>, part long")
        max_partition_id //= fan_in
    return np.linalg.qr(
        np.vstack(
            [_to_matrix(factors.toArrow()["row"], width), np.zeros((width, width))]
        ),
        mode="r",
    )


def _reduce_blocks(
    batches: Iterator[pa.RecordBatch], centre: np.ndarray
) -> Iterator[pa.RecordBatch]:
    factor = np.zeros((0, len(centre) + 1))
    block_rows = max(_VALUES_PER_BLOCK // len(centre), 2 * len(centre))
    for batch in batches:
        for start in range(0, len(batch), block_rows):
            block = (
                _to_matrix(batch["embedding"].slice(start, block_rows), len(centre))
                - centre
            )
            factor = np.linalg.qr(
                np.vstack([factor, np.insert(block, 0, 1.0, axis=1)]), mode="r"
            )
    yield pa.record_batch({"row": _rows(factor)})


def _merge_factors(factors: pa.Table) -> pa.Table:
    merged = np.linalg.qr(_to_matrix(factors["row"], len(factors["row"][0])), mode="r")
    return pa.table({"row": _rows(merged), "part": factors["part"][: len(merged)]})


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), width)
    )


def _rows(matrix: np.ndarray) -> pa.ListArray:
    return build_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
