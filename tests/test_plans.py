"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.building import box, frame
from yieldmap.catalog import discover_jobs
from yieldmap.operators import geocoding
from yieldmap.operators.containment import join_containing_areas, index_areas
from yieldmap.operators.joins import attach
from yieldmap.sources.rental_files import parse_valid_documents
from yieldmap.sources.tables import read_table


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_joining_aggregate_back_on_hot_key_uses_skew_join(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).select(
        "id", when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    )
    joined_df = attach(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "name",
    [
        "geocode_point_in_polygon",
        "geocode_nearest",
        "repair_effect_on_income",
        "comparable_listing_prices",
    ],
)
def test_spatial_joins_are_equi_joins_without_python_udfs(spark, odd_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Arrow",
        get_physical_plan(discover_jobs()[name](spark, odd_dir)),
    )


def test_large_index_is_not_broadcast_and_dense_points_span_partitions(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    index = index_areas(
        frame(spark, [(1, "country", [[box(-5, 40, 15, 60)]])], "postcode_areas"),
        "postcode",
    )
    points_df = spark.range(2000).select(
        (52.3 + col("id") / 1e5).alias("lat"), lit(4.9).alias("lon")
    )
    joined_df = join_containing_areas(
        points_df, index, "postcode", max_broadcast_bytes=0
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 500


def test_repair_postcodes_does_not_rescan_listings_or_postcode_areas(
    spark, odd_dir, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    assert not re.search(
        "listings.parquet|postcode_areas.parquet",
        get_physical_plan(discover_jobs()["repair_postcodes"](spark, odd_dir)),
    )


def test_repair_postcodes_reads_and_materializes_only_required_columns(
    spark, odd_dir, settings, monkeypatch
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    captured_dfs = []
    original_stored = geocoding.stored
    monkeypatch.setattr(
        geocoding,
        "stored",
        lambda df, purpose: captured_dfs.append(df) or original_stored(df, purpose),
    )
    discover_jobs()["repair_postcodes"](spark, odd_dir)
    (listings_df,), required_columns = captured_dfs, [
        "listing_id",
        "zipcode",
        "latitude",
        "longitude",
    ]
    assert (
        re.findall(
            r"(\w+):",
            re.search(r"ReadSchema: struct<(.*)>", get_physical_plan(listings_df))[1],
        )
        == required_columns
    )
    assert listings_df.columns == [*required_columns, "postal_code", "method"]


def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_physical_plan(discover_jobs()["listing_review_sample"](spark, odd_dir)),
    )


def test_report_prunes_unused_columns(spark, odd_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    scans = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(discover_jobs()["break_even_nights"](spark, odd_dir)),
    )
    assert [re.findall(r"(\w+):", scan) for scan in scans] == [
        ["postal_code", "rent", "additional_costs_raw", "registration_cost"],
        ["zipcode", "room_type", "bedrooms", "price"],
    ]


def test_json_is_parsed_once_when_multiple_fields_are_used(spark, odd_dir):
    documents_df = parse_valid_documents(
        read_table(spark, odd_dir, "rental_lines"),
        col("raw_line"),
        ["postal_code", "rent"],
    )
    assert (
        get_physical_plan(documents_df.where(col("rent") != col("postal_code"))).count(
            "from_json"
        )
        == 1
    )
