"""Assign documents to shards of nearly equal byte size, keeping each group in one shard.

This uses longest-processing-time scheduling (Graham, 1969): groups are assigned, largest first, to the least
loaded shard. Groups of equal size are interchangeable, so the heap does not process them individually. It consumes
one row per distinct size (at most the square root of twice the total size) and determines how many groups of that
size each shard receives. These quotas are split into pages of ranks, and each group looks up its shard in the page
containing its rank among groups of its size, at a cost independent of the number of shards. The resulting loads
are identical to those from scheduling the groups one by one.
"""

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    crc32,
    desc,
    explode,
    floor,
    get,
    inline,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from yieldmap.llm.corpus import deduplicate_by_key, text_or_empty
from yieldmap.llm.scaling import look_up, with_prefix_sum
from yieldmap.operators.joins import broadcast_if_small
from yieldmap.workspace import stored

ShardLoadHeap = list[tuple[int, int]]

_RANKS_PER_PAGE = 256
_QUOTAS_PER_BATCH = 1 << 18
_QUOTA_ARROW_TYPE = pa.struct(
    {"shard": pa.int32(), "first": pa.int64(), "last": pa.int64()}
)
_QUOTAS_SCHEMA = "load long, quotas array<struct<shard: int, first: long, last: long>>"


def plan_shards(
    documents: DataFrame, shards: int, together: Column | None = None
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (the zero-based position in the shard).

    ``size`` is the text's UTF-8 byte length plus one for a separator; the checksum lets readers verify a shard.
    Documents with the same ``together`` value (by default, their text) get consecutive slots in the same shard. The
    largest shard exceeds the smallest by at most its own smallest group. Input partitioning does not affect the result.

    Null text is treated as empty, and very long text is only measured. Null is a regular ``together`` value.
    Ties go to the lowest shard number. IDs are deduplicated with ``deduplicate_by_key``, other columns are ignored,
    and empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("There must be a shard.")
    # Hash collisions are harmless: the colliding groups just end up in the same shard.
    group_key = xxhash64(text_or_empty() if together is None else together).alias(
        "group"
    )
    doc_sizes = stored(
        deduplicate_by_key(documents).select(
            "doc_id", *_size_and_checksum_columns(), group_key
        ),
        "sizes",
    )
    groups = stored(
        doc_sizes.groupBy("group").agg(F.sum("size").alias("load")), "groups"
    )
    assigned = stored(
        look_up(doc_sizes, _assign_groups_to_shards(groups, shards), ["group"]),
        "shards",
    )
    numbered = with_prefix_sum(assigned, lit(1), ["shard"], ["group", "doc_id"])
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", col("total_before").alias("slot")
    )


def write_shards(documents: DataFrame, plan: DataFrame, path: str) -> None:
    """Write the documents to a new directory ``path``, partitioned by ``shard``, in files of sorted ``slot`` ranges.

    Large shards are written by multiple tasks. Existing ``shard`` and ``slot`` columns are replaced.
    """
    deduplicated = deduplicate_by_key(documents.drop("shard", "slot"))
    assigned = deduplicated.join(
        plan.select("doc_id", "shard", "slot").hint("merge"), "doc_id"
    )
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def verify_shards(plan: DataFrame, path: str) -> DataFrame:
    """Compare written shards with the plan, returning ``planned``, ``found`` and ``is_whole`` per ``shard``.

    ``planned`` and ``found`` hold ``documents`` and ``bytes`` totals and a ``digest`` of every ID, slot and text, or
    null if the shard is absent on that side. This detects missing, duplicated, moved and modified documents. Only
    one row per shard and task is shuffled.
    """
    reader = plan.sparkSession.read.schema(
        plan.select("doc_id", "shard", "slot").schema.toDDL() + ", text string"
    )
    actual = reader.parquet(path).select(
        "doc_id", "shard", "slot", *_size_and_checksum_columns()
    )
    digest = bit_xor(xxhash64("doc_id", "slot", "text_crc32")).alias("digest")
    totals = struct(
        F.count("*").alias("documents"), F.sum("size").alias("bytes"), digest
    )
    expected = plan.groupBy("shard").agg(totals.alias("planned"))
    comparison = expected.join(
        actual.groupBy("shard").agg(totals.alias("found")), "shard", "full"
    )
    return comparison.withColumn("is_whole", col("planned").eqNullSafe(col("found")))


def assign_equal_size_groups(
    heap: ShardLoadHeap, size: int, count: int
) -> Counter[int]:
    """Assign ``count`` groups of equal size to a heap of ``(load, shard)`` and return the group count per shard.

    Groups guaranteed to fit below the final fill level of the least loaded shards are assigned in bulk.
    """
    group_counts = Counter()
    if count > len(heap):
        cumulative_loads = accumulate(load for load, _ in sorted(heap))
        fill_level = min(
            (total + count * size) // num_shards
            for num_shards, total in enumerate(cumulative_loads, start=1)
        )
        group_counts = +Counter(
            {shard: (fill_level - load) // size for load, shard in heap}
        )
        heap[:] = sorted(
            (load + group_counts[shard] * size, shard) for load, shard in heap
        )
    for _ in range(count - group_counts.total()):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        group_counts[shard] += 1
    return group_counts


def _size_and_checksum_columns() -> list[Column]:
    text = text_or_empty()
    return [
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    ]


def _assign_groups_to_shards(groups: DataFrame, shards: int) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""
    size_counts = (
        groups.groupBy("load").count().repartition(1).sortWithinPartitions(desc("load"))
    )
    pages = stored(
        _paginate_quotas(
            size_counts.mapInArrow(
                partial(_compute_quota_batches, shards=shards), _QUOTAS_SCHEMA
            )
        ),
        "quotas",
    )
    ranked = with_prefix_sum(groups, lit(1), ["load"], ["group"])
    rank = col("total_before")
    with_quotas = ranked.withColumn("page", _page_index(rank)).join(
        broadcast_if_small(pages), ["load", "page"]
    )
    remaining_quotas = F.filter("quotas", lambda quota: quota["last"] >= rank)
    return with_quotas.select("group", get(remaining_quotas, 0)["shard"].alias("shard"))


def _paginate_quotas(quotas: DataFrame) -> DataFrame:
    """Return, per ``load`` and ``page``, the sorted ``quotas`` whose rank ranges overlap the page."""
    exploded = quotas.select("load", inline("quotas")).repartition("load", "shard")
    with_pages = exploded.withColumn(
        "page", explode(sequence(_page_index(col("first")), _page_index(col("last"))))
    )
    return with_pages.groupBy("load", "page").agg(
        sort_array(collect_list(struct("last", "shard"))).alias("quotas")
    )


def _page_index(rank: Column) -> Column:
    return floor(rank / _RANKS_PER_PAGE)


def _compute_quota_batches(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield, per group size, the shards that receive such groups and the ``first`` and ``last`` rank of each quota."""
    heap = [(0, shard) for shard in range(shards)]
    chunk_size = max(1, _QUOTAS_PER_BATCH // shards)
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        size_counts = zip(
            chunk["load"].to_pylist(), chunk["count"].to_pylist(), strict=True
        )
        quotas = [
            _to_rank_ranges(assign_equal_size_groups(heap, size, count))
            for size, count in size_counts
        ]
        yield pa.record_batch(
            {
                "load": chunk["load"],
                "quotas": pa.array(quotas, pa.list_(_QUOTA_ARROW_TYPE)),
            }
        )


def _to_rank_ranges(counts: Counter[int]) -> list[tuple[int, int, int]]:
    return [
        (shard, end - counts[shard], end - 1)
        for shard, end in zip(counts, accumulate(counts.values()), strict=True)
    ]
