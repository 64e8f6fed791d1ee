"""Tests for the ranking's robustness checks, using datasets small enough to verify by hand."""

from datetime import timedelta

from tests.building import JULY, write_tables
from tests.comparing import assert_same_rows
from yieldmap.plans.rents import repeat_rent_index
from yieldmap.plans.vetting import (
    amount_reading_effect,
    ranking_movement,
    vetted_ranking,
)


def make_crawl_record(crawl_id, advert_id, postcode, rent, days_ago=0, **fees):
    crawled_at = JULY - timedelta(days=days_ago)
    return dict(
        crawl_id=crawl_id,
        _id=[advert_id],
        postal_code=postcode,
        rent=rent,
        crawled_at=crawled_at,
        **fees,
    )


def home(listing_id, postcode, price, latitude):
    return (
        listing_id,
        postcode,
        latitude,
        "5.0",
        "Entire home/apt",
        "2",
        "1",
        price,
        None,
    )


def test_income_under_three_amount_parsing_rules(spark, tmp_path):
    rentals = [
        make_crawl_record(
            1,
            "a",
            "1000AA",
            "€ 1.200,-",
            additional_costs_raw="€ 49,50",
            registration_cost="0",
        ),
        make_crawl_record(
            2,
            "b",
            "1000 aa",
            "€ 600,-",
            additional_costs_raw="-",
            registration_cost="€ 10",
        ),
    ]
    effect_df = amount_reading_effect(spark, write_tables(tmp_path, rentals=rentals))
    assert_same_rows(
        effect_df.collect(),
        [("1000AA", 2, (50 + 610) / 2, 1, 50.0, (1249.5 + 610) / 2)],
    )


def test_vetted_ranking_excludes_duplicates_placeholder_prices_and_sparse_postcodes(
    spark, tmp_path
):
    rentals = [
        *(
            make_crawl_record(n, "often seen", "1000AA", "300", days_ago=n)
            for n in range(1, 9)
        ),
        make_crawl_record(10, "often seen", "1000AA", "€ 1.000,-"),
        make_crawl_record(11, "b", "1000AA", "600"),
        make_crawl_record(12, "placeholder", "1000AA", "99999"),
        *(make_crawl_record(20 + n, f"c{n}", "2000ZZ", "500") for n in range(2)),
    ]
    listings = [
        *(home(n, "1000AA", "50", f"52.0000{n}") for n in range(5)),
        home(5, "1000AA", "150", "52.1"),
        home(6, "1000AA", "9999", "52.2"),
        home(7, "2000ZZ", "900", "52.3"),
    ]
    ranking_df = vetted_ranking(
        spark, write_tables(tmp_path, rentals=rentals, listings=listings), min_offers=2
    )
    assert_same_rows(ranking_df.collect(), [(1, "1000AA", 2, 800.0, 2, 100.0, 8.0)])


def test_ranking_movement_reports_rank_changes_and_new_postcodes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        rentals=[
            make_crawl_record(1, "a", "1000AA", "500"),
            make_crawl_record(2, "b", "1000AB", "500"),
        ],
        listings=[
            home(1, "1000AA", "100", "52"),
            home(2, "1000AB", "80", "52"),
            home(3, "1000AC", "10", "52"),
        ],
        rental_lines=[(1, "day.json", '{"postalCode": "1000 ac", "rent": 700}')],
        listing_lines=[(1, "day.csv", "1000AB,52,5,Entire home/apt,2,1,200,")],
    )
    movement_df = ranking_movement(spark, data_dir).select(
        "rank_no", "postal_code", "previous_rank_no", "places_gained"
    )
    assert list(map(tuple, movement_df.collect())) == [
        (1, "1000AB", 2, 1),
        (2, "1000AA", 1, -1),
        (3, "1000AC", None, None),
    ]


def test_expensive_new_advert_does_not_affect_rent_index(spark, tmp_path):
    rentals = [
        *(
            make_crawl_record(n, "a", "1000AA", rent, days_ago)
            for n, (rent, days_ago) in enumerate([("500", 40), ("550", 9), ("550", 0)])
        ),
        make_crawl_record(5, "newcomer", "1000AB", "5000"),
        make_crawl_record(6, "after a gap", "1000AB", "400", days_ago=40),
        make_crawl_record(7, "after a gap", "1000AB", "800"),
    ]
    index_df = repeat_rent_index(spark, write_tables(tmp_path, rentals=rentals))
    assert_same_rows(
        index_df.drop("region", "month_start").collect(),
        [(1, 1.1, 110.0), (1, 1.0, 110.0)],
    )
