"""Near-duplicate detection for embeddings using sorted random-hyperplane LSH (Charikar, 2002).

Each pass assigns every vector an LSH key of concatenated random-hyperplane bits, sorts the vectors by key, and
compares each one with a bounded window of neighbours. Verified pairs from all passes are merged into connected
components.

Vectors whose keys share a prefix form a bucket (the ``run`` column), which normally fits in one window. Vectors in a
dense region agree on most bits and produce oversized buckets. These are rehashed several times with hyperplanes
through the bucket mean, which do split them. Finally, the edges within each component are counted exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    expr,
    greatest,
    hypot,
    inline,
    least,
    lit,
    log1p,
    log2,
    pmod,
    sequence,
    shiftleft,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from yieldmap.functions.evaluation import let
from yieldmap.llm.batches import build_list_array
from yieldmap.llm.corpus import deduplicate_by_key
from yieldmap.llm.scaling import look_up
from yieldmap.llm.whitening import is_finite_vector
from yieldmap.operators.components import connected_components, compute_component_labels
from yieldmap.operators.joins import broadcast_if_small
from yieldmap.workspace import stored

_KEY_BITS = 62
_WINDOWS_PER_LOOKBACK = 4
_PASSES_PER_SHUFFLE = 16
# Target recall for pairs at the similarity threshold when rehashing a dense bucket.
_DENSE_BUCKET_RECALL = 0.95
# After mean-centring, the angle between such pairs grows with bucket density. Rehashing allows for up to 60 degrees.
_MIN_CENTRED_COSINE = 0.5


@dataclass(frozen=True)
class SearchSettings:
    """LSH search parameters.

    Buckets hold about ``window`` vectors, and each vector is compared with at most a few windows of its bucket.

    The number of passes is chosen so that a pair exactly at the threshold is found with probability ``recall``.
    More similar pairs have higher recall. A dense bucket of ``n`` vectors is rehashed ``O(n ** 0.6)`` times. This
    maintains recall when unrelated vectors are 1.4 times as far apart as the threshold allows; in denser regions,
    recall degrades slowly as the region grows.
    """

    window: int = 256
    recall: float = 0.99
    seed: int = 0

    @property
    def reach(self) -> int:
        return self.window * _WINDOWS_PER_LOOKBACK

    def prefix_bits(self, n_vectors: int) -> int:
        """Return the key prefix length at which uniformly distributed vectors give buckets that fit in one window."""
        return (
            math.ceil(math.log2(n_vectors / self.window))
            if n_vectors > self.window
            else 0
        )

    def passes(self, n_vectors: int, threshold: float) -> int:
        recall_per_pass = (1 - math.acos(threshold) / math.pi) ** self.prefix_bits(
            n_vectors
        )
        return (
            1
            if recall_per_pass >= 1
            else math.ceil(math.log1p(-self.recall) / math.log1p(-recall_per_pass))
        )


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the lowest id in the connected component) and ``kept``
    (whether the row has that id).

    Two vectors match if their double-precision cosine similarity is at least ``threshold``; there are no false
    positives. ``n_links`` counts all of a vector's matches within its component, not just those found in a window.
    Identical vectors are searched once and always match. Vectors of different dimensions never match. The result
    depends on the seed but not on the partitioning.

    Null, empty and zero vectors, and vectors with null or non-finite elements, match nothing. Ids are
    deduplicated with ``deduplicate_by_key``, other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold is a cosine above 0.")
    vector = col("embedding")
    deduplicated = deduplicate_by_key(
        embeddings.select(col("vec_id").cast("long"), vector), "vec_id", "embedding"
    )
    valid = deduplicated.filter(
        is_finite_vector(vector) & exists(vector, lambda value: value != 0)
    )
    nodes = stored(
        valid.groupBy(vector).agg(
            F.min("vec_id").alias("node"), count("*").alias("copies")
        ),
        "vectors",
    )

    n_vectors = nodes.count()
    passes = range(settings.passes(n_vectors, threshold))
    pass_groups = (
        passes[start : start + _PASSES_PER_SHUFFLE]
        for start in passes[::_PASSES_PER_SHUFFLE]
    )
    edges = [
        stored(
            _find_similarity_edges(
                nodes, pass_group, settings.prefix_bits(n_vectors), threshold, settings
            ),
            "links",
        )
        for pass_group in pass_groups
    ]
    members = stored(
        look_up(connected_components(reduce(DataFrame.union, edges)), nodes, ["node"]),
        "members",
    )

    node_labels = nodes.join(
        _compute_degrees(members, threshold, settings).hint("merge"), "node", "left"
    ).select(
        vector,
        (col("copies") - 1 + zeroifnull("degree")).alias("n_links"),
        coalesce("group_id", "node").alias("component_id"),
    )
    labelled = look_up(
        deduplicated, node_labels.filter(col("n_links") > 0), ["embedding"]
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    )
    return labelled.withColumn("kept", col("vec_id") == col("component_id"))


def _find_similarity_edges(
    nodes: DataFrame,
    passes: range,
    prefix_bits: int,
    threshold: float,
    settings: SearchSettings,
) -> DataFrame:
    """Run the given LSH passes and return edges ``(a, b)`` that connect the matching vectors found."""
    lsh_columns = {
        "run": size("embedding"),
        "sorts": lit(list(passes)),
        "bits": lit(prefix_bits),
    }
    entries = _keyed(nodes.withColumns(lsh_columns), col("embedding"), [settings.seed])
    dense_buckets = stored(
        entries.groupBy("run").count().filter(col("count") > settings.reach), "crowds"
    )
    if not dense_buckets.isEmpty():
        dense_buckets = broadcast_if_small(dense_buckets)
        dense_entries = stored(
            entries.join(dense_buckets, "run").drop("key"), "crowded"
        )
        entries = entries.join(dense_buckets, "run", "left_anti").unionByName(
            _rehash_dense_buckets(dense_entries, threshold, settings)
        )
    sorted_entries = (
        entries.drop("sort")
        .repartition("run")
        .sortWithinPartitions("run", "key", "node")
    )
    return sorted_entries.mapInArrow(
        partial(_compare_windows, threshold=threshold, settings=settings),
        "a long, b long",
    )


def _rehash_dense_buckets(
    dense_entries: DataFrame, threshold: float, settings: SearchSettings
) -> DataFrame:
    """Assign new buckets and LSH keys to the vectors in dense buckets.

    Core vectors, those closest to the bucket mean, all match each other, so each takes part in only one rehash pass.
    """
    centred = _with_residuals(dense_entries, dense_entries, "run", threshold)
    variance = greatest(1 - _squared_norm(col("mean")), lit(1e-12))
    angle = acos(greatest(1 - (1 - threshold) / variance, lit(_MIN_CENTRED_COSINE)))
    prefix_bits = ceil(log2(col("count") / settings.reach)).cast("int")
    n_passes = ceil(
        math.log1p(-_DENSE_BUCKET_RECALL)
        / log1p(-((1 - angle / math.pi) ** prefix_bits))
    )
    n_passes = greatest(n_passes, lit(1))
    single_pass = array(pmod(xxhash64("node", "run"), n_passes))
    pass_ids = when(col("core"), single_pass).otherwise(sequence(lit(0), n_passes - 1))
    # Include the parent pass id so that each pass uses different hyperplanes.
    pass_ids = transform(pass_ids, lambda pass_id: shiftleft(col("sort"), 32) + pass_id)
    return _keyed(
        centred.withColumns({"sorts": pass_ids, "bits": prefix_bits}),
        col("residual"),
        [settings.seed, 1],
    )


def _keyed(vectors: DataFrame, direction: Column, seed: list[int]) -> DataFrame:
    """Explode each vector to one row per pass id in ``sorts``, with the LSH ``key`` of ``direction`` and its bucket.

    Each new bucket (``run``) is the subset of the previous bucket whose keys share their first ``bits`` bits.
    """

    @arrow_udf("array<long>")
    def lsh_keys_udf(directions: pa.Array, pass_ids: pa.Array) -> pa.Array:
        return _compute_lsh_keys(directions, pass_ids, seed)

    with_keys = vectors.withColumn("keys", lsh_keys_udf(direction, "sorts"))
    entries = with_keys.select(
        "node", "embedding", "run", "bits", inline(arrays_zip("sorts", "keys"))
    )
    bucket_id = xxhash64("run", "sorts", expr(f"shiftright(keys, {_KEY_BITS} - bits)"))
    return entries.select(
        "node",
        "embedding",
        bucket_id.alias("run"),
        col("sorts").cast("long").alias("sort"),
        col("keys").alias("key"),
    )


def _with_residuals(
    vectors: DataFrame, reference_vectors: DataFrame, group_key: str, threshold: float
) -> DataFrame:
    """Add the per-group ``mean`` of the normalised ``reference_vectors`` and each vector's ``residual`` from it.

    ``core`` flags vectors close enough to the mean that any two of them are guaranteed to match.
    """
    unit_vector = _l2_normalise(col("embedding"))
    means = reference_vectors.groupBy(group_key).agg(
        vector_to_array(Summarizer.mean(array_to_vector(unit_vector))).alias("mean")
    )
    centred = vectors.join(
        broadcast_if_small(stored(means, "means")), group_key, "left"
    )
    centred = centred.withColumn(
        "residual", zip_with("mean", unit_vector, lambda mean, value: value - mean)
    )
    is_core = _squared_norm(col("residual")) < (1 - threshold) / 2 - 1e-9
    return centred.withColumn("core", coalesce(is_core, lit(False)))


def _compute_degrees(
    members: DataFrame, threshold: float, settings: SearchSettings
) -> DataFrame:
    """Return each ``node``'s ``group_id`` and exact ``degree``: its matches in the component, excluding its own copies.

    In a large component, core vectors need not be compared with each other. The remaining vectors are hashed into
    blocks numbered from 0 up, which are compared with each other and with the core blocks, numbered from -1 down.
    The cost is quadratic for a large component with no core.
    """
    is_core = col("core")
    is_large = col("group_size") > settings.window
    block_size = settings.reach
    centred = _with_residuals(members, members.filter(is_large), "group_id", threshold)
    group_sizes = (
        centred.filter(is_large)
        .groupBy("group_id")
        .agg(
            ceil(count_if(is_core) / block_size).alias("core_blocks"),
            ceil(count_if(~is_core) / block_size).alias("outer_blocks"),
            F.sum(when(is_core, col("copies"))).alias("core_copies"),
        )
    )
    with_sizes = centred.join(
        broadcast_if_small(stored(group_sizes, "group-sizes")), "group_id", "left"
    )
    with_sizes = with_sizes.fillna({"core_blocks": 0, "outer_blocks": 1})
    node_hash = xxhash64("node")
    core_degrees = with_sizes.filter(is_core).select(
        "node", "group_id", (col("core_copies") - col("copies")).alias("degree")
    )

    block = when(is_core, -1 - pmod(node_hash, "core_blocks")).otherwise(
        pmod(node_hash, "outer_blocks")
    )
    other_blocks = sequence(
        when(is_core, 0).otherwise(-col("core_blocks")), col("outer_blocks") - 1
    )
    block_pairs = with_sizes.filter(col("outer_blocks") > 0).select(
        "node",
        "group_id",
        "embedding",
        "copies",
        block.alias("block"),
        explode(other_blocks).alias("partner"),
    )
    tiles = block_pairs.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )

    def count_degrees(tile: pa.Table) -> pa.Table:
        return _count_degrees_in_tile(tile, threshold)

    tile_degrees = tiles.groupBy("group_id", "low", "high").applyInArrow(
        count_degrees, "node long, group_id long, degree long"
    )
    degrees_by_node = core_degrees.unionByName(tile_degrees).groupBy("node")
    return degrees_by_node.agg(
        F.min("group_id").alias("group_id"), F.sum("degree").alias("degree")
    )


def _squared_norm(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, value: acc + value * value)


def _l2_normalise(vector: Column) -> Column:
    norm_expr = aggregate(vector, lit(0.0), lambda acc, value: hypot(acc, value))
    return let(norm_expr, lambda norm: transform(vector, lambda value: value / norm))


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _to_normalised_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = _to_padded_matrix(vectors)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_lsh_keys(
    directions: pa.Array, pass_ids: pa.Array, seed: list[int]
) -> pa.Array:
    """Compute each direction's LSH key for each of its passes. The pass id seeds the random hyperplanes."""
    matrix = _to_padded_matrix(directions)
    row_indices = pc.list_parent_indices(pass_ids).to_numpy()
    flat_pass_ids = pass_ids.flatten().to_numpy()
    keys = np.empty(len(flat_pass_ids), np.int64)
    order = np.argsort(flat_pass_ids, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(flat_pass_ids[order])) + 1):
        hyperplanes = np.random.default_rng(
            [*seed, flat_pass_ids[indices[0]]]
        ).standard_normal((matrix.shape[1], _KEY_BITS))
        keys[indices] = (matrix[row_indices[indices]] @ hyperplanes > 0) @ (
            1 << np.arange(_KEY_BITS)[::-1]
        )
    return build_list_array(keys, pc.list_value_length(pass_ids).to_numpy())


def _compare_windows(
    batches: Iterator[pa.RecordBatch], threshold: float, settings: SearchSettings
) -> Iterator[pa.RecordBatch]:
    """Compare each sorted vector with up to ``settings.reach`` preceding vectors in the same bucket."""
    carryover = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*carryover, batch])
        matrix = _to_normalised_matrix(table["embedding"])
        bucket_ids = table["run"].to_numpy()
        indices = np.arange(len(table))
        bucket_starts = np.maximum.accumulate(
            indices * (bucket_ids != np.roll(bucket_ids, 1))
        )
        lookback_starts = np.maximum(bucket_starts, indices - settings.reach)
        edges = []
        for start in range(len(table) - len(batch), len(table), settings.window):
            window = slice(start, start + settings.window)
            lookback = slice(lookback_starts[start], start + settings.window)
            in_range = (lookback_starts[window, None] <= indices[lookback]) & (
                indices[lookback] < indices[window, None]
            )
            window_idx, lookback_idx = np.nonzero(
                (matrix[window] @ matrix[lookback].T >= threshold) & in_range
            )
            edges.append(
                _build_spanning_forest(
                    indices[lookback], window_idx + start - lookback.start, lookback_idx
                )
            )
        yield pa.record_batch(
            [*_build_spanning_forest(table["node"].to_numpy(), *np.hstack(edges))],
            names=["a", "b"],
        )
        carryover = table.slice(lookback_starts[-1]).to_batches()


def _build_spanning_forest(
    nodes: np.ndarray, src_indices: np.ndarray, dst_indices: np.ndarray
) -> np.ndarray:
    """Return the endpoints of a minimal edge set over ``nodes`` with the same connectivity as the given index pairs."""
    roots = compute_component_labels(src_indices, dst_indices, len(nodes))
    is_non_root = roots != np.arange(len(nodes))
    return np.array([nodes[is_non_root], nodes[roots[is_non_root]]])


def _count_degrees_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    matrix = _to_normalised_matrix(tile["embedding"])
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    low_mask = blocks == tile["low"][0].as_py()
    high_mask = blocks == tile["high"][0].as_py()
    adjacency = (matrix[low_mask] @ matrix[high_mask].T >= threshold) & (
        (low_mask != high_mask).any() | (nodes[low_mask][:, None] < nodes[high_mask])
    )
    degrees = np.zeros(len(matrix), np.int64)
    degrees[low_mask] += adjacency @ copies[high_mask]
    degrees[high_mask] += copies[low_mask] @ adjacency
    return pa.table({"node": nodes, "group_id": tile["group_id"], "degree": degrees})
