"""Tests for proximity searches, checked against brute-force pairwise comparison."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tests.building import distance_m, frame, write_tables
from tests.comparing import assert_matches_reference_sql, assert_same_rows
from yieldmap.operators import proximity
from yieldmap.plans.neighbourhoods import (
    comparable_listing_prices,
    duplicate_listings,
    listing_hotspots,
    nearby_competition,
)

SITES_SCHEMA = "id bigint, kind string, lat double, lon double"


@pytest.fixture
def small_cubes(monkeypatch):
    """Lower the cube capacities so that even small inputs are searched several levels deep."""
    monkeypatch.setattr(proximity, "_TOP_CUBE_CAPACITY", 12)
    monkeypatch.setattr(proximity, "_INNER_CUBE_CAPACITY", 12)


@pytest.fixture(scope="module")
def points():
    rng = random.Random(6)
    clusters = [
        (52.0, 4.0, 0.002, 150),
        (52.0003, 4.0003, 0.00008, 200),
        (52.0009, 4.0, 0.00002, 60),
        (-16.0, 180.0, 0.001, 60),
        (89.999, 0.0, 0.0009, 10),
        (89.9995, 120.0, 0.0004, 10),
        (0.0, 0.0, 0.0004, 30),
    ]
    locations = [
        (
            lat + rng.uniform(-spread, spread),
            (lon + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )
        for lat, lon, spread, size in clusters
        for _ in range(size)
    ]
    return [
        (point_id, rng.choice("aab"), *location)
        for point_id, location in enumerate([*locations, *locations[:5], (10.0, 10.0)])
    ]


def find_points_within_radius(points, origin, radius_m):
    """Return (distance, id) for each point within the radius that has the origin's kind, nearest first."""
    candidates = (
        (distance_m(*origin[2:], *point[2:]), point[0])
        for point in points
        if point[1] == origin[1]
    )
    return sorted(candidate for candidate in candidates if candidate[0] <= radius_m)


@pytest.mark.parametrize("crowded", [False, True])
def test_aggregate_within_radius_includes_each_site_once(
    spark, request, points, crowded
):
    if crowded:
        request.getfixturevalue("small_cubes")
    origins_df = frame(spark, points, SITES_SCHEMA)
    sites_df = origins_df.select(
        "kind", "lat", "lon", col("id").alias("id_sum"), col("id").alias("id_min")
    )
    result_df = proximity.aggregate_within_radius(
        origins_df, sites_df, 100.0, {"id_sum": F.sum, "id_min": F.min}, ["kind"]
    )
    neighbour_ids = {
        point: [
            site_id for _, site_id in find_points_within_radius(points, point, 100.0)
        ]
        for point in points
    }
    assert_same_rows(
        result_df.collect(),
        [(*point, sum(ids), min(ids)) for point, ids in neighbour_ids.items()],
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_nearest_sites_match_brute_force(spark, request, points, crowded):
    if crowded:
        request.getfixturevalue("small_cubes")
    origins_df = frame(spark, points, SITES_SCHEMA)
    result_df = proximity.find_nearest_sites(
        origins_df,
        origins_df.withColumnRenamed("id", "site"),
        150.0,
        "site",
        3,
        ["kind"],
    )
    expected = [
        (point[0], rank, site_id, distance)
        for point in points
        for rank, (distance, site_id) in enumerate(
            find_points_within_radius(points, point, 150.0)[:3], 1
        )
    ]
    assert_same_rows(
        result_df.select("id", "place", "site", "distance_m").collect(), expected
    )


def test_candidate_pairs_are_pruned_before_ranking(spark, monkeypatch):
    rng = random.Random(8)
    pair_counts = []
    top_k_per_group = proximity.top_k_per_group
    dense_points = [
        (n, "a", 52 + rng.uniform(0, 0.005), 4 + rng.uniform(0, 0.008))
        for n in range(500)
    ]
    monkeypatch.setattr(
        proximity,
        "top_k_per_group",
        lambda pairs_df, *args: pair_counts.append(pairs_df.count())
        or top_k_per_group(pairs_df, *args),
    )
    origins_df = frame(spark, dense_points, SITES_SCHEMA)
    result_df = proximity.find_nearest_sites(
        origins_df,
        origins_df.withColumnRenamed("id", "site"),
        250.0,
        "site",
        3,
        ["kind"],
    )
    expected = [
        (point[0], site_id)
        for point in dense_points
        for _, site_id in find_points_within_radius(dense_points, point, 250.0)[:3]
    ]
    assert_same_rows(result_df.select("id", "site").collect(), expected)
    assert pair_counts[0] <= 4 * len(expected)


@pytest.mark.parametrize("form", [{}, {"listed_as": "sites"}])
def test_sparse_pairs_are_ranked_without_shuffle(spark, points, many_partitions, form):
    origins_df = frame(spark, points, SITES_SCHEMA)
    sites_df = origins_df.withColumnRenamed("id", "site")
    result_df = proximity.find_nearest_sites(
        origins_df, sites_df, 150.0, "site", 3, ["kind"], **form
    )
    post_join_plan = (
        result_df._jdf.queryExecution().executedPlan().toString().partition("Join")[0]
    )
    assert "row_number" in post_join_plan and "Exchange" not in post_join_plan


def test_skewed_origins_are_spread_across_partitions(spark, many_partitions):
    rng = random.Random(9)
    sparse_points = [(n, "a", 52 + n / 2000, 4.0) for n in range(60)]
    dense_points = [
        (n, "a", 52 + rng.uniform(0, 1e-5), 4 + rng.uniform(0, 1e-5))
        for n in range(60, 3000)
    ]
    # A site that appears twice in the input counts twice, regardless of how many blocks it is replicated to.
    sites_df = frame(spark, sparse_points * 2, SITES_SCHEMA).withColumnRenamed(
        "id", "site"
    )
    result_df = proximity.find_nearest_sites(
        frame(spark, sparse_points + dense_points, SITES_SCHEMA),
        sites_df,
        250.0,
        "site",
        2,
        ["kind"],
        "sites",
    )
    rows = result_df.select(
        "id", "sites.site", spark_partition_id().alias("task")
    ).collect()
    expected = [
        (
            point[0],
            [
                site_id
                for _, site_id in find_points_within_radius(
                    sparse_points * 2, point, 250.0
                )[:2]
            ],
        )
        for point in sparse_points + dense_points
    ]
    assert sorted((row.id, row.site) for row in rows) == expected
    assert max(Counter(row.task for row in rows).values()) < len(dense_points) / 3


def test_comparable_prices_handle_duplicate_and_incomplete_listings(
    spark, tmp_path, empty_dir
):
    def make_listing(listing_id, lat, room_type, price):
        return listing_id, None, lat, "4", room_type, None, None, price, None

    listings = [
        *[make_listing(1, "52", "a", "10")] * 2,
        *(make_listing(n, f"52.000{n}", "a", str(10 * n)) for n in range(2, 7)),
        make_listing(7, "52", "a", None),
        make_listing(8, "52", None, "80"),
        make_listing(9, None, "a", "90"),
        make_listing(10, "52", "", "100"),
    ]
    comparables_df = comparable_listing_prices(
        spark, write_tables(tmp_path, listings=listings)
    )
    assert_same_rows(
        comparables_df.filter(~col("listing_id").between(2, 6)).collect(),
        [(1, 4, 2, 35.0), (1, 4, 2, 35.0), (7, 5, 1, 20.0), (10, 0, None, None)],
    )
    assert comparable_listing_prices(spark, empty_dir).count() == 0


def test_large_radius_uses_great_circle_distance(spark):
    sites = [(1, "a", 0.0, 8.99), (2, "a", 0.0, 8.995)]
    assert distance_m(0, 0, 0, 8.99) < 1e6 < distance_m(0, 0, 0, 8.995)
    origins_df = frame(spark, [(0.0, 0.0)], "lat double, lon double")
    nearest_df = proximity.find_nearest_sites(
        origins_df, frame(spark, sites, SITES_SCHEMA), 1e6, "id", 2
    )
    assert [row.id for row in nearest_df.collect()] == [1]


def test_dense_cluster_is_pre_aggregated_instead_of_joined_pairwise(spark):
    rng = random.Random(7)
    dense_points = [
        (n, "a", 52 + rng.uniform(0, 1e-4), 4 + rng.uniform(0, 1e-4))
        for n in range(3000)
    ]
    origins_df = frame(spark, dense_points, SITES_SCHEMA)
    partials_df = proximity.partial_aggregate_within_radius(
        origins_df,
        origins_df.select("lat", "lon", lit(1).alias("n")),
        100.0,
        {"n": F.sum},
    )
    row_count, pair_count = partials_df.agg(count("*"), F.sum("n")).first()
    assert pair_count == len(dense_points) ** 2
    assert row_count <= 8 * len(dense_points)


@pytest.mark.parametrize("job", [duplicate_listings, listing_hotspots])
def test_pre_aggregating_dense_clusters_does_not_split_groups(
    spark, tmp_path, points, small_cubes, job
):
    listings = [
        (listing_id, None, f"{lat:.8f}", f"{lon:.8f}", room_type, "2", "1", "80", None)
        for listing_id, room_type, lat, lon in points
    ]
    data_dir = write_tables(tmp_path, listings=listings)
    groups = job(spark, data_dir).toArrow()
    assert max(Counter(groups.column(1).to_pylist()).values()) > 100
    assert_matches_reference_sql(groups, job.__name__, data_dir)


@pytest.mark.parametrize("prices", [(10**20, 80), (10**40, 2 * 10**20)])
def test_extreme_price_does_not_cause_precision_loss_in_competitor_average(
    spark, tmp_path, prices
):
    listings = [
        (n, None, "52", "4", None, None, None, str(price), None)
        for n, price in enumerate(prices)
    ]
    competition_df = nearby_competition(
        spark, write_tables(tmp_path, listings=listings)
    )
    assert_same_rows(
        competition_df.select("listing_id", "avg_rival_price").collect(),
        enumerate(map(float, reversed(prices))),
    )
