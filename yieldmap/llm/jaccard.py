"""Exact n-gram Jaccard similarity self-join that returns the connected components of matching documents.

1. Deduplicate documents with identical shingle sets, keeping one canonical document per set.
2. Prune documents with too many unique shingles to match any other. Counting shingles in one slice of
   the hash range, across all documents, is enough to rule out most of them.
3. Sort the remaining documents' shingles by exact frequency and build token-combination prefix signatures. A pair
   only needs its first common signature, so buckets and entries that cannot provide one are dropped.
4. Verify each member of a signature bucket against two pivots. This connects a cluster of near-duplicates
   in time linear in its size.
5. Compare bucket members that are still in different components, so no edge between components is missed. Overlap
   bounds from prefixes, unique shingles and a bitmap of shared shingles prune most non-matches before verification.

Shingles are compared by 63-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from yieldmap.llm.batches import iter_chunks, build_list_array
from yieldmap.llm.corpus import deduplicate_by_key
from yieldmap.llm.scaling import look_up
from yieldmap.llm.shingles import parity_bitmap, prefix_signatures, shingle_sets
from yieldmap.operators.components import connected_components
from yieldmap.operators.joins import broadcast_if_small
from yieldmap.workspace import stored

# The hash slice in step 2 covers the percentage of shingles in which a match may differ, plus this margin.
_SLICE_MARGIN_PERCENT = 10
_BITMAP_LONGS = 16
_PARTNERS_PER_LANE = 4096
_SIGNATURE_BATCH_SIZE = 256


def cluster_by_jaccard(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold_percent: int = 80,
    class_limits: Sequence[int] = (32, 2048),
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest id in the document's connected component).

    Two documents match if the intersection of their lower-cased word shingle sets is at least
    ``threshold_percent`` of the union. Shingles with a document frequency above the first of ``class_limits``
    are indexed in pairs, and those above the second in triples; these limits do not affect the result.

    A text shorter than ``shingle_words`` has one shingle. A null text or one without words has none and matches
    nothing. Long texts are not truncated and use about 200 bytes of task memory per word. Ids are deduplicated
    with ``deduplicate_by_key``, other columns are ignored, and empty input gives empty output.
    """
    if shingle_words < 1 or not 0 < threshold_percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the threshold lies from 1 to 100."
        )
    texts = deduplicate_by_key(documents.select(col("doc_id").cast("long"), "text"))
    slice_percent = 100 - threshold_percent + _SLICE_MARGIN_PERCENT
    summarise = partial(
        _summarise_shingle_batches, shingle_words=shingle_words, percent=slice_percent
    )
    summaries = texts.mapInArrow(
        summarise, "doc_id long, n_shingles long, digest binary, slice array<long>"
    )
    summaries = stored(summaries, "set-summaries")
    canonical_ids = stored(_with_canonical_ids(summaries), "originals")
    candidate_ids = stored(
        _select_candidates(summaries, canonical_ids, threshold_percent), "suspects"
    )
    sets = texts.join(
        broadcast_if_small(candidate_ids), "doc_id", "left_semi"
    ).mapInArrow(
        partial(_shingle_batches, shingle_words=shingle_words),
        "doc_id long, size long, shingles array<long>",
    )
    sets = stored(
        _build_signatures(
            stored(sets, "shingle-sets"), threshold_percent, class_limits
        ),
        "signatures",
    )
    entries = stored(_with_pivots(sets, threshold_percent), "buckets")

    pivot_edges = stored(
        _verified(_pairs_with_pivots(entries), sets, threshold_percent), "links"
    )
    components = _compute_components(pivot_edges)
    cross_edges = _pairs_across_groups(entries, components, sets, threshold_percent)
    cross_edges = stored(_verified(cross_edges, sets, threshold_percent), "links")
    if not cross_edges.isEmpty():
        components = _compute_components(
            components.toDF("a", "b").unionByName(cross_edges)
        )

    labelled = look_up(
        canonical_ids, components.withColumnRenamed("doc_id", "original"), ["original"]
    )
    return labelled.select(
        "doc_id", "n_shingles", coalesce("group_id", "original").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold_percent: int = 80
) -> DataFrame:
    """Keep the lowest-id document in each ``cluster_by_jaccard`` component, preserving all columns."""
    components = cluster_by_jaccard(documents, shingle_words, threshold_percent)
    duplicates = stored(
        components.filter(col("doc_id") != col("component_id")).select("doc_id"),
        "duplicates",
    )
    return deduplicate_by_key(documents).join(
        broadcast_if_small(duplicates), "doc_id", "left_anti"
    )


def _with_canonical_ids(summaries: DataFrame) -> DataFrame:
    """Return each document's ``n_shingles`` and canonical id (``original``): the lowest id with the same shingle set."""
    ids_by_digest = (
        summaries.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"))
    )
    canonical_id = coalesce("original", "doc_id").alias("original")
    return look_up(summaries, ids_by_digest, ["digest"]).select(
        "doc_id", "n_shingles", canonical_id
    )


def _select_candidates(
    summaries: DataFrame, canonical_ids: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return the ids of canonical documents that may share enough shingles with the rest of the corpus to match."""
    is_canonical = col("doc_id") == col("original")
    canonical_docs = summaries.join(
        broadcast_if_small(canonical_ids.filter(~is_canonical).select("doc_id")),
        "doc_id",
        "left_anti",
    )
    sampled_shingles = canonical_docs.select(
        "doc_id", explode("slice").alias("shingle")
    )
    frequencies = sampled_shingles.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("doc_id").alias("doc_id")
    )
    unique_counts = (
        frequencies.filter(col("holders") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("unshared"))
    )
    with_counts = canonical_ids.filter(is_canonical & (col("n_shingles") > 0)).join(
        unique_counts.hint("merge"), "doc_id", "left"
    )
    max_shared = col("n_shingles") - coalesce("unshared", lit(0))
    return with_counts.filter(
        100 * max_shared >= threshold_percent * col("n_shingles")
    ).select("doc_id")


def _build_signatures(
    sets: DataFrame, threshold_percent: int, class_limits: Sequence[int]
) -> DataFrame:
    """Return ``size``, ``shared`` shingles, their count and ``bitmap``, and ``prefix`` for each set that may match."""
    occurrences = sets.select("doc_id", explode_outer("shingles").alias("shingle"))
    frequencies = (
        occurrences.groupBy("shingle")
        .agg(count("*").alias("frequency"))
        .filter(col("frequency") > 1)
    )
    shared = (
        look_up(occurrences, frequencies, ["shingle"], "inner")
        .repartition("doc_id")
        .groupBy("doc_id")
    )
    shared = shared.agg(
        sort_array(collect_list(struct("frequency", "shingle"))).alias("shared")
    )
    with_sizes = shared.join(sets.select("doc_id", "size").hint("merge"), "doc_id")
    return with_sizes.filter(
        100 * F.size("shared") >= threshold_percent * col("size")
    ).mapInArrow(
        partial(
            _compute_signature_batches,
            threshold_percent=threshold_percent,
            class_limits=tuple(class_limits),
        ),
        "doc_id long, size long, shared array<long>, n_shared long, bitmap array<long>, "
        "prefix array<struct<signature: long, reach: long>>",
    )


def _with_pivots(sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Return the bucket entries that can be a matching pair's first common signature, each with two pivots.

    The pivots are the bucket's most representative member (``central``) and a random member (``drawn``).

    Members with the same ``previous`` signature already share an earlier bucket. For the smaller set of a matching
    pair, the overlap bound (``reach``) must also allow a match with a set of its own size; only such entries
    can be pivots.
    """
    prefix_with_previous = transform(
        "prefix",
        lambda entry, i: entry.withField("previous", get("prefix", i - 1)["signature"]),
    )
    entries = sets.select("doc_id", "size", inline(prefix_with_previous))
    size = col("size")
    max_overlap = col("reach")
    doc_hash = shiftrightunsigned(xxhash64("doc_id"), 32)
    is_pivot_candidate = _meets_jaccard_threshold(
        2 * size, max_overlap, threshold_percent
    )
    buckets = entries.groupBy("signature").agg(
        count("*").alias("members"),
        (
            (count("previous") < count("*")) | (F.min("previous") < F.max("previous"))
        ).alias("is_new"),
        F.min(when(is_pivot_candidate, size)).alias("smallest"),
        min_by(
            "doc_id",
            when(is_pivot_candidate, shiftleft(size - max_overlap, 32) - doc_hash),
        ).alias("central"),
        min_by("doc_id", when(is_pivot_candidate, doc_hash)).alias("drawn"),
    )
    buckets = buckets.filter(
        (col("members") > 1) & col("is_new") & col("smallest").isNotNull()
    )
    with_pivots = look_up(entries, buckets.drop("is_new"), ["signature"], "inner")
    return with_pivots.filter(
        _meets_jaccard_threshold(size + col("smallest"), max_overlap, threshold_percent)
    ).drop("smallest")


def _pairs_with_pivots(entries: DataFrame) -> DataFrame:
    """Pair each set with its distinct pivots. Near-duplicates share the same few pivots across many buckets."""
    pivots = array_union(collect_set("central"), collect_set("drawn"))
    pivots_by_doc = entries.groupBy("doc_id").agg(pivots.alias("pivots"))
    return pivots_by_doc.select(col("doc_id").alias("a"), explode("pivots").alias("b"))


def _pairs_across_groups(
    entries: DataFrame, components: DataFrame, sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return candidate pairs that share a bucket, are in different components, and pass the overlap bounds.

    Each bucket's ``anchor`` is the component of a random member. Only members outside it probe for matches, so a
    bucket with a single component needs no comparisons. Large buckets are salted by ``lane`` to limit join skew.
    """
    is_non_pivot = (col("doc_id") != col("central")) & (col("doc_id") != col("drawn"))
    non_pivots = entries.filter(is_non_pivot & (col("members") > 2)).drop(
        "members", "central", "drawn"
    )
    non_pivots = look_up(non_pivots, components, ["doc_id"]).withColumn(
        "group_id", coalesce("group_id", "doc_id")
    )
    anchors = non_pivots.groupBy("signature").agg(
        min_by("group_id", xxhash64("doc_id")).alias("anchor"),
        ceil(count("*") / _PARTNERS_PER_LANE).alias("lanes"),
        (F.min("group_id") < F.max("group_id")).alias("mixed"),
    )
    mixed_entries = look_up(
        non_pivots, anchors.filter("mixed").drop("mixed"), ["signature"], "inner"
    )
    mixed_entries = stored(
        look_up(
            mixed_entries,
            sets.select("doc_id", "n_shared", "bitmap"),
            ["doc_id"],
            "inner",
        ),
        "mixed-buckets",
    )

    left = mixed_entries.filter(col("group_id") != col("anchor"))
    left = left.withColumn("lane", explode(sequence(lit(0), col("lanes") - 1))).alias(
        "a"
    )
    right = (
        mixed_entries.withColumn("lane", pmod(xxhash64("doc_id"), "lanes"))
        .hint("merge")
        .alias("b")
    )
    key_conditions = [
        col(f"a.{name}") == col(f"b.{name}") for name in ("signature", "lane")
    ]
    is_canonical_order = (col("b.group_id") == col("b.anchor")) | (
        col("a.group_id") < col("b.group_id")
    )
    is_first_signature = coalesce(col("a.previous") != col("b.previous"), lit(True))
    hamming_distance = sum(
        bit_count(col("a.bitmap")[i].bitwiseXOR(col("b.bitmap")[i]))
        for i in range(_BITMAP_LONGS)
    )
    overlap_bounds = [
        least("a.reach", "b.reach"),
        shiftright(col("a.n_shared") + col("b.n_shared") - hamming_distance, 1),
    ]
    bound_conditions = [
        _meets_jaccard_threshold(
            col("a.size") + col("b.size"), bound, threshold_percent
        )
        for bound in overlap_bounds
    ]
    pairs = left.join(
        right,
        [*key_conditions, is_canonical_order, is_first_signature, *bound_conditions],
    )
    return pairs.select(col("a.doc_id").alias("a"), col("b.doc_id").alias("b"))


def _verified(pairs: DataFrame, sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Return the distinct pairs ``(a, b)`` that meet the threshold. Only candidates' shared shingles are shuffled."""
    ordered_pairs = pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    with_sets = pairs = stored(
        ordered_pairs.filter(col("a") != col("b")).distinct(), "candidates"
    )
    candidate_ids = pairs.select(explode(F.array("a", "b")).alias("doc_id")).distinct()
    candidate_sets = sets.join(
        broadcast_if_small(candidate_ids), "doc_id", "left_semi"
    ).select("doc_id", "size", "shared")
    for side in ("a", "b"):
        with_sets = look_up(
            with_sets,
            candidate_sets.toDF(side, f"{side}_size", f"{side}_shared"),
            [side],
            "inner",
        )
    overlap = F.size(array_intersect("a_shared", "b_shared")).cast("long")
    return with_sets.filter(
        _meets_jaccard_threshold(
            col("a_size") + col("b_size"), overlap, threshold_percent
        )
    ).select("a", "b")


def _meets_jaccard_threshold(
    total_size: Column, overlap: Column, threshold_percent: int
) -> Column:
    """Check the Jaccard threshold, given the sum of two sets' sizes and the size of their intersection."""
    return (100 + threshold_percent) * overlap >= threshold_percent * total_size


def _compute_components(edges: DataFrame) -> DataFrame:
    return stored(
        connected_components(edges).select(col("node").alias("doc_id"), "group_id"),
        "groups",
    )


def _summarise_shingle_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int, percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size, its digest, and its shingles in the lowest ``percent`` of the hash range."""
    max_hash = (2**63 - 1) * min(percent, 100) // 100
    for batch in iter_chunks(batches):
        sets = shingle_sets(batch["text"], shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, sets)),
                "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                "slice": _to_list_array(
                    [
                        hashes[: hashes.searchsorted(max_hash, "right")]
                        for hashes in sets
                    ]
                ),
            }
        )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches):
        sets = shingle_sets(batch["text"], shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": pa.array(map(len, sets)),
                "shingles": _to_list_array(sets),
            }
        )


def _compute_signature_batches(
    batches: Iterator[pa.RecordBatch],
    threshold_percent: int,
    class_limits: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(offset, _SIGNATURE_BATCH_SIZE)
        for batch in batches
        for offset in range(0, len(batch), _SIGNATURE_BATCH_SIZE)
    )
    for chunk in chunks:
        sets, prefixes = [], []
        for size, shared in zip(
            chunk["size"].to_pylist(), chunk["shared"], strict=True
        ):
            frequencies, shingles = (
                field.to_numpy() for field in shared.values.flatten()
            )
            sorted_shingles = list(
                zip(frequencies.tolist(), shingles.tolist(), strict=True)
            )
            prefixes.append(
                list(
                    prefix_signatures(
                        size, sorted_shingles, threshold_percent, class_limits
                    ).items()
                )
            )
            sets.append(shingles)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "size": chunk["size"],
                "shared": _to_list_array(sets),
                "n_shared": pa.array(map(len, sets)),
                "bitmap": _to_list_array(
                    [parity_bitmap(hashes, _BITMAP_LONGS) for hashes in sets]
                ),
                "prefix": pa.array(
                    prefixes,
                    pa.list_(pa.struct({"signature": pa.int64(), "reach": pa.int64()})),
                ),
            }
        )


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return build_list_array(
        np.concatenate(arrays), np.array([len(array) for array in arrays])
    )
