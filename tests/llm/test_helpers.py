from itertools import accumulate

from pyspark.sql.functions import col, when

from tests.llm.samples import collect_by_id, make_documents_df, with_conflicting_columns
from yieldmap.llm.arrays import prefix_scan
from yieldmap.llm.corpus import deduplicate_by_key
from yieldmap.llm.scaling import with_prefix_sum
from yieldmap.operators.joins import broadcast_if_small


def test_prefix_scan_across_block_boundaries(spark):
    arrays = [[], [5], list(range(256)), list(range(257)), [n % 7 for n in range(1000)]]
    df = spark.createDataFrame([(values,) for values in arrays], "values array<int>")
    assert [row[0] for row in df.select(prefix_scan(col("values"))).collect()] == [
        list(accumulate(a)) for a in arrays
    ]


def test_prefix_sum_across_partitions_of_skewed_group(spark, many_partitions):
    df = spark.range(300).select("id", when(col("id") % 10 > 0, "hot").alias("group"))
    totals_df = with_prefix_sum(df, col("id"), ["group"], ["id"])
    for n, row in collect_by_id(totals_df, "id").items():
        assert row["total_before"] == sum(
            m for m in range(n) if (m % 10 > 0) == (n % 10 > 0)
        )


def test_broadcasts_only_within_size_limit(spark):
    def get_physical_plan(max_bytes):
        joined_df = spark.range(1000).join(
            broadcast_if_small(spark.range(100), max_bytes), "id"
        )
        return joined_df._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in get_physical_plan(10_000)
    assert "Broadcast" not in get_physical_plan(100)


def test_deduplicate_by_key_keeps_max_text(spark):
    documents = with_conflicting_columns(
        make_documents_df(spark, ["a", "b", "b", None, "c", "d"], [1, 1, 1, 1, None, 2])
    )
    deduplicated_df = deduplicate_by_key(documents)
    assert deduplicated_df.columns == documents.columns
    assert {n: row["text"] for n, row in collect_by_id(deduplicated_df).items()} == {
        1: "b",
        2: "d",
    }
