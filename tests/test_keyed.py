"""Tests for bucketed tables that store the latest row per key."""

import json
import re

import pytest
from pyspark.sql.functions import assert_true, rand

from tests.building import JULY, frame
from tests.comparing import assert_same_rows
from yieldmap.plans.refreshing import AdvertStore
from yieldmap.sources import keyed
from yieldmap.sources.keyed import KeyedTable

VERSIONS_SCHEMA = "key string, version bigint"


def get_operators_above_bucketed_scan(df) -> list[str]:
    """Return the physical operators from the plan root down to and including the bucketed scan."""
    plan_lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    operator_path = []
    for line in plan_lines:
        depth = len(re.match(r"[ :+-]*", line)[0])
        operator_path = [
            *(entry for entry in operator_path if entry[0] < depth),
            (depth, line[depth:]),
        ]
        if "Bucketed: true" in line:
            return [operator for _, operator in operator_path]
    raise AssertionError("\n".join(plan_lines))


def test_read_merges_commits_and_snapshots_without_shuffle(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path / "it's here"),
        ["key"],
        ["version"],
        buckets=5,
        snapshot_every=2,
    )
    table.commit(
        frame(spark, [(None, 0), *((str(n), 0) for n in range(500))], VERSIONS_SCHEMA),
        254,
    )
    reopened = KeyedTable(
        spark, table.root, ["key"], ["version"], buckets=99, snapshot_every=2
    )
    for version, key in enumerate([None, "7", "new"], start=255):
        reopened.commit(frame(spark, [(key, version)], VERSIONS_SCHEMA), version)
    latest_df = reopened.read()
    assert not [
        operator
        for operator in get_operators_above_bucketed_scan(latest_df)
        if "Exchange" in operator
    ]
    assert_same_rows(
        latest_df.collect(),
        [(None, 255), ("new", 257), *((str(n), 256 * (n == 7)) for n in range(500))],
    )
    assert reopened.buckets == 5 and not spark.catalog.listTables(pattern="yieldmap*")


@pytest.mark.parametrize("max_pruning_keys", [1, 5000])
def test_lookup_returns_stored_version_despite_hash_collisions(
    spark, tmp_path, monkeypatch, max_pruning_keys
):
    monkeypatch.setattr(keyed, "_MAX_PRUNING_KEYS", max_pruning_keys)
    table = KeyedTable(spark, str(tmp_path), ["a", "b"], ["version"])
    # Spark's hash function skips nulls, so the first two keys collide.
    for batch in (
        [("x", None, 1), (None, "x", 2), ("y", "y", 3)],
        [("x", None, 4), ("y", "y", 0)],
    ):
        table.commit(frame(spark, batch, "a string, b string, version bigint"))
    lookup_keys_df = frame(
        spark,
        [("x", None), (None, "x"), ("y", "y"), ("y", "y"), ("z", "z")],
        "a string, b string",
    )
    result_df = table.with_stored(lookup_keys_df).select("a", "stored.version")
    assert not [
        operator
        for operator in get_operators_above_bucketed_scan(result_df)
        if "Exchange" in operator
    ]
    assert_same_rows(
        result_df.collect(), [("x", 4), (None, 2), ("y", 3), ("y", 3), ("z", None)]
    )
    assert table.with_stored(lookup_keys_df.limit(0)).isEmpty()


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["version"])
    table.commit(frame(spark, [("a", 0)], VERSIONS_SCHEMA))
    with pytest.raises(Exception, match="is not true"):
        table.commit(
            frame(spark, [("a", 9)], VERSIONS_SCHEMA).filter(
                assert_true(rand() < 0).isNull()
            )
        )
    table.commit(frame(spark, [("b", 1)], VERSIONS_SCHEMA))
    assert_same_rows(table.read().collect(), [("a", 0), ("b", 1)])


def test_growing_table_is_rebucketed_and_lookups_still_avoid_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "_MAX_BUCKET_BYTES", 16_000)
    table = KeyedTable(
        spark, str(tmp_path), ["key"], ["version"], buckets=2, snapshot_every=2
    )
    for version in range(3):
        assert table.buckets == 2
        table.commit(
            frame(
                spark,
                [(str(n), version) for n in range(1000 * version, 3000)],
                VERSIONS_SCHEMA,
            )
        )
    reopened = KeyedTable(
        spark, table.root, ["key"], ["version"], buckets=2, snapshot_every=2
    )
    reopened.commit(frame(spark, [("7", 3)], VERSIONS_SCHEMA))
    assert reopened.buckets in (4, 8)
    assert_same_rows(
        reopened.read().collect(),
        [(str(n), 3 if n == 7 else n // 1000) for n in range(3000)],
    )

    result_df = reopened.with_stored(
        frame(spark, [("7",), ("2500",)], "key string")
    ).select("key", "stored.version")
    *operators, scan = get_operators_above_bucketed_scan(result_df)
    assert re.search(f"SelectedBucketsCount: [12] out of {reopened.buckets}", scan)
    assert not [operator for operator in operators if "Exchange" in operator]
    assert_same_rows(result_df.collect(), [("7", 3), ("2500", 2)])


def test_schema_evolution_allows_new_columns_and_upcasts_but_rejects_type_changes(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["version"])
    table.commit(
        frame(
            spark, [(1, 0, "a"), (2, 0, "b")], "key bigint, version bigint, note string"
        )
    )
    table.commit(frame(spark, [(650.5, 1, 2)], "rent double, version int, key int"))
    with pytest.raises(TypeError, match="version is stored as bigint, not double"):
        table.commit(
            frame(spark, [(1, 2.5, "c")], "key bigint, version double, refused string")
        )
    assert table.read().columns == ["key", "version", "note", "rent"]
    assert_same_rows(table.read().collect(), [(1, 0, "a", None), (2, 1, None, 650.5)])
    result_df = table.with_stored(frame(spark, [(1,), (2,), (3,)], "key int")).select(
        "key", "stored.version"
    )
    assert_same_rows(result_df.collect(), [(1, 0), (2, 1), (3, None)])


def test_small_upsert_prunes_buckets_and_does_not_shuffle_stored_rows(
    spark, tmp_path, many_partitions
):
    store = AdvertStore(spark, str(tmp_path), buckets=16)
    store.initialise(
        frame(
            spark,
            [{"crawl_id": n, "_id": [str(n)], "crawled_at": JULY} for n in range(400)],
            "rentals",
        )
    )
    documents = [
        json.dumps({"_id": [rental_id], "crawledAt": "2025-08-01T00:00:00Z"})
        for rental_id in ("7", "new")
    ]
    upserts_df = store.winners_among(
        frame(
            spark,
            [(n, "day", text) for n, text in enumerate(documents)],
            "rental_lines",
        )
    )
    *operators, scan = get_operators_above_bucketed_scan(upserts_df)
    assert re.search("SelectedBucketsCount: [12] out of 16", scan)
    assert not [operator for operator in operators if "Exchange" in operator]
    assert_same_rows(
        upserts_df.select("rental_id", "origin").collect(),
        [("7", "updated"), ("new", "inserted")],
    )
