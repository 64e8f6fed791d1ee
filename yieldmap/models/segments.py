"""Deterministic k-means segmentation."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    struct,
    when,
)

from yieldmap.workspace import materialise

_ROWS_PER_PARTITION = 25_000
_SEED = 7
# Convergence threshold for centroid movement, in standard deviations.
_TOLERANCE = 0.01
_MAX_ITERATIONS = 100


def with_segments(
    df: DataFrame, key_col: str, features: Sequence[Column], k: int
) -> DataFrame:
    """Add a ``segment`` label from 0 to ``k - 1``, in ascending order of the centroids' first feature.

    Features are standardised, and constant features are set to 0. Rows are repartitioned and sorted by the
    unique ``key_col`` before initialisation, so the result is independent of input order and partitioning.
    """
    feature_cols = [f"_feature_{i}" for i in range(len(features))]
    df = materialise(df.withColumns(dict(zip(feature_cols, features, strict=True))))
    stat_exprs = [
        struct(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
        for name in feature_cols
    ]
    row_count, *feature_stats = df.agg(count("*"), *stat_exprs).first()
    z_scores = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(feature_cols, feature_stats, strict=True)
    ]
    if row_count == 0:
        return df.withColumn("segment", lit(0)).drop(*feature_cols)

    partitioned_df = df.repartition(
        2 + row_count // _ROWS_PER_PARTITION, key_col
    ).sortWithinPartitions(key_col)
    vectors_df = partitioned_df.withColumn("_point", array_to_vector(array(*z_scores)))
    # The default block solver can fail when there are fewer distinct rows than clusters.
    kmeans = KMeans(
        k=k,
        seed=_SEED,
        tol=_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
        initSteps=5,
        solver="row",
        featuresCol="_point",
    )
    centroids = sorted(np.array(kmeans.fit(vectors_df).clusterCenters()).tolist())

    squared_distances = array(
        *(
            sum(
                (z_score - coord) ** 2
                for z_score, coord in zip(z_scores, centroid, strict=True)
            )
            for centroid in centroids
        )
    )
    nearest_index = array_position(squared_distances, array_min(squared_distances)) - 1
    return df.withColumn("segment", nearest_index.cast("int")).drop(*feature_cols)
