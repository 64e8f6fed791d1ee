import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, crc32, expr, lit

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from yieldmap.llm.queries import balanced_shards
from yieldmap.llm.sharding import (
    assign_equal_size_groups,
    plan_shards,
    verify_shards,
    write_shards,
)


def assign_shards_greedily(sizes, shards):
    """Assign each size, largest first, to the least-loaded shard and return the sizes per shard."""
    sizes_by_shard = [[] for _ in range(shards)]
    for size in sorted(sizes, reverse=True):
        min(sizes_by_shard, key=sum).append(size)
    return sizes_by_shard


def assert_valid_shard_plan(plan, texts, shards, group_keys=None):
    assert plan.keys() == texts.keys()
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        text_bytes = (text or "").encode()
        assert (plan[doc_id]["size"], plan[doc_id]["text_crc32"]) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        groups[group_keys[doc_id] if group_keys else text_bytes].append(plan[doc_id])
    sizes_by_shard = [[] for _ in range(shards)]
    for rows in groups.values():
        (shard,), slots = {row["shard"] for row in rows}, [row["slot"] for row in rows]
        assert max(slots) - min(slots) == len(rows) - 1
        sizes_by_shard[shard].append(sum(row["size"] for row in rows))
    assert [
        sorted(sizes, reverse=True) for sizes in sizes_by_shard
    ] == assign_shards_greedily(sum(sizes_by_shard, []), shards)
    for shard in range(shards):
        slots = sorted(row["slot"] for row in plan.values() if row["shard"] == shard)
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("shards", [1, 2, 7])
def test_bulk_assignment_matches_sequential_greedy_assignment(shards):
    rng = random.Random(shards)
    for _ in range(100):
        size_counts = Counter(
            {
                rng.choice([3, 20, 500]) - rng.randrange(3): rng.randint(1, 30)
                for _ in range(5)
            }
        )
        heap = [(0, shard) for shard in range(shards)]
        sizes_by_shard = [[] for _ in range(shards)]
        for size in sorted(size_counts, reverse=True):
            for shard, n_assigned in assign_equal_size_groups(
                heap, size, size_counts[size]
            ).items():
                sizes_by_shard[shard] += [size] * n_assigned
        assert sizes_by_shard == assign_shards_greedily(size_counts.elements(), shards)


def test_bulk_assignment_scales_to_a_trillion_groups():
    assert assign_equal_size_groups(
        [(0, 0), (0, 1), (10**15, 2)], 10, 10**12 + 1
    ) == {0: 10**12 // 2 + 1, 1: 10**12 // 2}


def test_handles_edge_case_texts_and_oversized_group(spark, many_partitions):
    rng = random.Random(13)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        *["copied " * 9] * 300,
        *(generate_text(rng, 3) for _ in range(600)),
    ]
    plans = [
        collect_by_id(
            plan_shards(
                with_conflicting_columns(make_documents_df(spark, texts, partitions=n)),
                5,
            )
        )
        for n in (1, 6)
    ]
    assert_valid_shard_plan(plans[0], dict(enumerate(texts)), 5)
    assert plans[0] == plans[1]


@pytest.mark.parametrize("shards", [3, 700, 300_000])
def test_handles_quotas_spanning_or_sharing_pages(spark, shards):
    texts = [f"{i:04d}" + "." * (i % 50 == 0) * (i % 7) for i in range(1500)]
    plan = collect_by_id(plan_shards(make_documents_df(spark, texts), shards))
    # Shards beyond the number of groups stay empty.
    assert_valid_shard_plan(plan, dict(enumerate(texts)), min(shards, len(texts)))


def test_balanced_shards_on_sample_documents(spark, data_dir):
    plan = collect_by_id(balanced_shards(spark, data_dir))
    assert_valid_shard_plan(
        plan,
        {row["doc_id"]: row["text"] for row in read_sample_rows(data_dir, "documents")},
        16,
    )
    assert {(row["law"], row["grown_shard"]) for row in plan.values()} == {
        ("bytes", None)
    }


def test_writes_shards_in_slot_order_grouped_by_source(spark, tmp_path):
    texts = [f"text {i}" for i in range(40)]
    sources = [["web", "news", None, "code"][i % 4] for i in range(40)]
    documents = make_documents_df(
        spark, [*texts, "a", "no id"], [*range(40), 3, None], [*sources, "code", "web"]
    )
    documents = with_conflicting_columns(documents).withColumn("slot", lit("replaced"))
    plan = plan_shards(documents, 3, together=col("source"))
    assert_valid_shard_plan(collect_by_id(plan), dict(enumerate(texts)), 3, sources)

    write_shards(documents, plan, str(tmp_path / "shards"))
    for file in tmp_path.glob("shards/*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[-1] + 1))
    written_df = spark.read.parquet(str(tmp_path / "shards")).withColumn(
        "text_crc32", crc32("text")
    )
    assert collect_by_id(written_df.select(plan.drop("size").columns)) == collect_by_id(
        plan.drop("size")
    )


def test_verification_detects_missing_duplicated_or_modified_documents(spark, tmp_path):
    documents = make_documents_df(spark, [None, "", *(f"text {i}" for i in range(30))])
    plan = plan_shards(documents, 5)
    intact_path = str(tmp_path / "whole")
    corrupted_path = str(tmp_path / "damaged")
    write_shards(documents, plan, intact_path)
    assert [row.is_whole for row in verify_shards(plan, intact_path).collect()] == [
        True
    ] * 5

    # Simulate corruption by dropping, modifying and duplicating rows.
    corrupted_df = spark.read.parquet(intact_path).filter(
        "shard != 0 AND NOT (shard = 1 AND slot = 2)"
    )
    corrupted_df = corrupted_df.withColumn(
        "text", expr("IF(shard = 3, upper(text), text)")
    )
    corrupted_df.union(corrupted_df.filter("shard = 2 AND slot = 0")).write.partitionBy(
        "shard"
    ).parquet(corrupted_path)
    report = sorted(verify_shards(plan, corrupted_path).collect())
    assert [row.is_whole for row in report] == [False] * 4 + [True] and report[
        0
    ].found is None


def test_empty_input_returns_no_rows(spark):
    assert plan_shards(make_documents_df(spark, []), 4).count() == 0
