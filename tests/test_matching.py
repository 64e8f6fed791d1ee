"""Tests for matching homes across markets, using synthetic data with known true matches."""

import random

from tests.building import frame, write_tables
from tests.comparing import assert_matches_reference_sql, assert_same_rows
from yieldmap.operators import matching, proximity
from yieldmap.plans.adverts import match_homes_across_markets

DEGREES_PER_METRE = 1 / 111_195


def write_market_tables(data_dir, adverts, listings):
    """Write the rental and listing input tables.

    Adverts are ``(ids, north_m, floor, area)`` tuples and listings are ``(id, north_m, floor, area)`` tuples.
    """
    rentals = [
        {"crawl_id": n, "_id": ids, "rent": "900", "area_sqm": f"{area} m2"}
        for n, (ids, *_, area) in enumerate(adverts)
    ]
    return write_tables(
        data_dir,
        rentals=rentals * 2,
        rental_locations=[
            (n, 52 + north_m * DEGREES_PER_METRE, 4.0, floor)
            for n, (_, north_m, floor, _) in enumerate(adverts)
        ],
        listings=[
            (
                n,
                None,
                f"{52 + north_m * DEGREES_PER_METRE:.8f}",
                "4",
                "Entire home/apt",
                "2",
                "1",
                "90",
                None,
            )
            for n, north_m, *_ in listings
        ],
        listing_details=[(n, area, floor, 100) for n, _, floor, area in listings],
    )


def test_matches_and_candidate_counts_equal_hand_computed_values(spark, tmp_path):
    adverts = [
        (["moved"], 500, 1, 60),
        (["moved"], 0, 1, 60),
        (["moved"], 1e7, 1, 60),
        *(([f"twin {n}"], 100, 2, 15) for n in range(2)),
        (["any floor"], 200, None, 80),
        (["other floor"], 300, 3, 40),
        (["absurd"], 300, 4, 10**30),
    ]
    listings = [
        *[(1, 5, None, 66), (8, 1, 1, 67), (9, 15.1, 1, 60), (10, 500, 1, 60)],
        *((n, 100, 2, 15) for n in (4, 3, 2)),
        *[(5, 208, 0, 80), (6, 202, 7, 72), (7, 300, 4, 40)],
    ]
    matches_df = match_homes_across_markets(
        spark, write_market_tables(tmp_path, adverts, listings)
    )
    assert_same_rows(
        matches_df.select(
            "rental_id", "listing_id", "fitting_listings", "fitting_adverts"
        ).collect(),
        [
            ("moved", 1, 1, 1),
            ("twin 0", 2, 3, 2),
            ("twin 1", 2, 3, 2),
            ("any floor", 6, 2, 1),
        ],
    )


def test_dense_cluster_of_distinct_locations_matches_brute_force_reference(
    spark, tmp_path
):
    rng = random.Random(2)

    def make_offer():
        return (
            rng.gauss(0, 8),
            rng.choice([1, 1, 2, None]),
            rng.choice([50, 50, rng.randint(0, 300), 2**31 - 1]),
        )

    data_dir = write_market_tables(
        tmp_path,
        [([str(n)], *make_offer()) for n in range(1500)],
        [(n, *make_offer()) for n in range(1500)],
    )
    assert_matches_reference_sql(
        match_homes_across_markets(spark, data_dir).toArrow(),
        "match_homes_across_markets",
        data_dir,
    )


def test_only_offers_in_dense_clusters_are_exploded_by_join_key(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(3)
    row_counts = []
    original_keyed = matching._keyed
    monkeypatch.setattr(
        matching,
        "_keyed",
        lambda df, *keys: row_counts.append(df.count()) or original_keyed(df, *keys),
    )

    def make_offers(offsets_m):
        return [
            (north_m, rng.choice([1, 2, None]), rng.randint(40, 90))
            for north_m in offsets_m
        ]

    # Simulate a street with a tower block at its start, so some adverts have both dense and sparse candidate listings.
    adverts = make_offers(
        rng.uniform(-20, 20) if n < 40 else 5 * (n - 40) for n in range(600)
    )
    listings = make_offers(0 if n < 300 else 3 * (n - 310) for n in range(1200))
    data_dir = write_market_tables(
        tmp_path,
        [([str(n)], *offer) for n, offer in enumerate(adverts)],
        [(n, *offer) for n, offer in enumerate(listings)],
    )
    assert_matches_reference_sql(
        match_homes_across_markets(spark, data_dir).toArrow(),
        "match_homes_across_markets",
        data_dir,
    )
    assert all(0 < count < 200 for count in row_counts) and len(row_counts) == 2


def test_only_colocated_adverts_are_grouped_and_joined_back(
    spark, tmp_path, monkeypatch
):
    joined_dfs = []
    search_row_counts = []
    original_attach = matching.attach
    original_pairs_within = matching.pairs_within
    monkeypatch.setattr(
        matching,
        "attach",
        lambda df, *args: joined_dfs.append(df) or original_attach(df, *args),
    )
    monkeypatch.setattr(
        matching,
        "pairs_within",
        lambda df, *args: search_row_counts.append(df.count())
        or original_pairs_within(df, *args),
    )
    sparse_adverts = [([f"street {n}"], 1000 + 40 * n, 1, 50) for n in range(900)]
    colocated_adverts = [([f"pin {n}"], 0, 1, 50) for n in range(600)]
    data_dir = write_market_tables(
        tmp_path,
        sparse_adverts + colocated_adverts,
        [(n, 1000 * n + 5, 1, 50) for n in range(10)],
    )
    assert_matches_reference_sql(
        match_homes_across_markets(spark, data_dir).toArrow(),
        "match_homes_across_markets",
        data_dir,
    )
    assert search_row_counts == [len(sparse_adverts) + 1]
    assert max(df.count() for df in joined_dfs) == len(colocated_adverts) + 9


def test_advert_matches_once_when_candidates_span_split_and_unsplit_cubes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(proximity, "_TOP_CUBE_CAPACITY", 40)
    adverts = [([str(n)], 7 * n + 0.3, 1, 50) for n in range(300)]
    data_dir = write_market_tables(
        tmp_path, adverts, [(n, 4 * n, None, 50) for n in range(500)]
    )
    assert_matches_reference_sql(
        match_homes_across_markets(spark, data_dir).toArrow(),
        "match_homes_across_markets",
        data_dir,
    )


def test_duplicate_and_null_id_offers_are_counted_individually(spark):
    home_schema = "lat double, lon double, floor_no int, area_sqm double"
    home = (52.0, 4.0, None, 50.0)
    adverts = [
        ("a", *home),
        ("a", *home),
        (None, *home),
        ("no pin", None, None, 1, 50.0),
    ]
    listings = [(1, *home), (1, *home), (2, 52.0, 4.0, 3, 55.0)]
    matches_df = matching.match_offers(
        frame(spark, adverts, f"rental_id string, {home_schema}"),
        frame(spark, listings, f"listing_id bigint, {home_schema}"),
    )
    assert_same_rows(
        matches_df.collect(),
        [(rental_id, *home, 0.0, 1, 3, 3) for rental_id in ("a", "a", None)],
    )


def test_matching_meets_precision_and_recall_thresholds(spark, tmp_path):
    rng = random.Random(1)
    adverts = []
    listings = []
    true_pairs = set()
    for n in range(1200):
        building_north_m = 60 * (n // 8)
        floor = rng.randint(0, 5)
        area = rng.randint(10, 120)
        in_both_markets = n % 4 == 0
        if in_both_markets or n % 2:
            adverts.append(
                ([str(n)], building_north_m + rng.uniform(-3, 3), floor, area)
            )
        if in_both_markets or not n % 2:
            listings.append(
                (
                    n,
                    building_north_m + rng.uniform(-6, 6),
                    floor,
                    round(area * rng.uniform(0.95, 1.05)),
                )
            )
        true_pairs |= {(str(n), n)} if in_both_markets else set()
    rows = match_homes_across_markets(
        spark, write_market_tables(tmp_path, adverts, listings)
    ).collect()
    unambiguous_pairs = {
        (row.rental_id, row.listing_id)
        for row in rows
        if row.fitting_listings == row.fitting_adverts == 1
    }
    assert len(unambiguous_pairs & true_pairs) >= 0.85 * len(unambiguous_pairs)
    assert len(
        {(row.rental_id, row.listing_id) for row in rows} & true_pairs
    ) >= 0.95 * len(true_pairs)


def test_empty_input_returns_no_matches(spark, empty_dir):
    assert match_homes_across_markets(spark, empty_dir).count() == 0
