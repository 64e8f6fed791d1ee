"""Tests for sketches, samples and models, checked against exact results or by accuracy on held-out rows."""

from collections import Counter
from itertools import product
from statistics import mean

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.building import frame, write_tables
from tests.comparing import assert_same_rows, run_duckdb_query
from yieldmap.models.bootstrap import estimate_lead_probabilities
from yieldmap.models.segments import with_segments
from yieldmap.plans import predictions
from yieldmap.plans.audits import listing_review_sample
from yieldmap.plans.markets import ranking_stability
from yieldmap.plans.rents import approx_distinct_adverts, approx_income_quantiles
from yieldmap.sources.tables import table_path
from yieldmap.statements import with_common_ctes


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_result(data_dir, sql) -> pd.DataFrame:
    return run_duckdb_query(data_dir, with_common_ctes(sql)).to_pandas()


def result(job, spark, data_dir) -> pd.DataFrame:
    return job(spark, data_dir).toArrow().to_pandas()


def write_reordered_tables(data_dir, output_dir, *table_names):
    """Copy the given tables with reversed row order and small row groups."""
    write_tables(output_dir)
    for name in table_names:
        table = pq.read_table(table_path(data_dir, name))
        pq.write_table(
            table.take(np.arange(len(table))[::-1]),
            table_path(str(output_dir), name),
            row_group_size=100,
        )
    return str(output_dir)


def test_approx_income_quantiles_are_within_rank_error(spark, any_dir):
    incomes = query_exact_result(
        any_dir,
        "SELECT unnest([sector, 'all']) AS sector, income FROM rental_rows WHERE is_full",
    )
    estimates = result(approx_income_quantiles, spark, any_dir)
    expected_keys = sorted(product(set(incomes.sector), (50, 90, 99)))
    assert (
        sorted(zip(estimates.sector, estimates.quantile_pct, strict=True))
        == expected_keys
    )
    for row in estimates.itertuples():
        group = incomes.income[incomes.sector == row.sector]
        quantile = row.quantile_pct / 100
        assert row.row_count == len(group)
        assert (group == row.income).any()
        assert (group < row.income).sum() <= (quantile + 0.001) * len(group) + 1
        assert (group <= row.income).sum() >= (quantile - 0.001) * len(group) - 1


def test_approx_distinct_adverts_are_within_tolerance_including_totals(spark, any_dir):
    exact_counts = query_exact_result(
        any_dir,
        """
        SELECT coalesce(sector, 'all') AS sector, coalesce(month, 'all') AS time_period,
               count(*) AS row_count, count(DISTINCT rental_id) AS adverts
        FROM (SELECT *, strftime(crawled_at, '%Y-%m') AS month FROM rental_rows)
        WHERE is_full AND rental_id IS NOT NULL AND month IS NOT NULL GROUP BY CUBE (sector, month)
        """,
    )
    joined = exact_counts.merge(
        result(approx_distinct_adverts, spark, any_dir), "outer"
    )
    assert len(joined) == len(exact_counts)
    assert np.allclose(joined.advert_estimate, joined.adverts, rtol=0.03, atol=0.5)


def test_sample_is_stratified_uniform_and_independent_of_file_layout(
    spark, data_dir, tmp_path
):
    sample = result(listing_review_sample, spark, data_dir).fillna(
        {"room_type": "none"}
    )
    listings = query_exact_result(
        data_dir,
        "SELECT listing_id, coalesce(room_type, 'none') AS room_type FROM listings",
    )
    for room_type, ids in listings.groupby("room_type").listing_id:
        stratum_sample = sample[sample.room_type == room_type]
        assert stratum_sample.listing_id.isin(ids).all()
        assert (
            len(stratum_sample)
            == stratum_sample.listing_id.nunique()
            == min(len(ids), 100)
        )
        assert (
            stratum_sample.weight.sum()
            == pytest.approx(len(ids))
            == stratum_sample.stratum_size.max()
        )
        assert (
            len(ids) <= 100
            or 30 <= (stratum_sample.listing_id <= ids.median()).sum() <= 70
        )
    rerun_sample = result(
        listing_review_sample,
        spark,
        write_reordered_tables(data_dir, tmp_path, "listings"),
    )
    assert set(rerun_sample.listing_id) == set(sample.listing_id)


def test_lead_probabilities_match_exhaustive_bootstrap(spark):
    incomes = {
        "1000AA": [100.0, 200.0],
        "1000AB": [150.0],
        "1000AC": [0.0, 150.0, 400.0],
        "1000AD": [-1.0],
    }
    resample_means = [
        [mean(resample) for resample in product(values, repeat=len(values))]
        for values in incomes.values()
    ]
    lead_counts = Counter(np.argmax(means) for means in product(*resample_means))
    expected = {
        postcode: lead_counts[index] / lead_counts.total()
        for index, postcode in enumerate(incomes)
    }
    # A single large outlier determines the leader here, which a normal approximation would get wrong.
    incomes |= {"2000AA": [100.0] * 4999 + [1e6], "2000AB": [100.5]}
    expected |= {"2000AA": 1 - np.exp(-1), "2000AB": np.exp(-1)}

    rows = [
        (postcode[:4], postcode, income)
        for postcode, values in incomes.items()
        for income in values
    ]
    probabilities = estimate_lead_probabilities(
        frame(spark, rows, "sector string, postal_code string, income double")
    ).collect()
    assert {row.postal_code: row.lead_chance for row in probabilities} == pytest.approx(
        expected, abs=0.08
    )
    assert {row.postal_code: row.income_count for row in probabilities} == {
        postcode: len(values) for postcode, values in incomes.items()
    }


def test_lead_probabilities_sum_to_one_and_are_deterministic(spark, any_dir, tmp_path):
    probabilities = result(ranking_stability, spark, any_dir)
    assert np.allclose(
        probabilities.groupby(probabilities.postal_code.str[:4]).lead_chance.sum(), 1
    )
    assert_same_rows(
        ranking_stability(
            spark, write_reordered_tables(any_dir, tmp_path, "listings")
        ).collect(),
        probabilities.to_numpy().tolist(),
    )


@pytest.mark.parametrize(
    ("job", "rows", "lowest", "highest", "max_error_share"),
    [
        (
            predictions.predict_rent,
            "SELECT DISTINCT crawl_id AS id, rent_no AS price FROM rental_rows WHERE area_no > 0",
            100,
            10_000,
            0.35,
        ),
        (
            predictions.predict_listing_price,
            "SELECT listing_id AS id, price FROM listing_rows",
            10,
            2_000,
            0.45,
        ),
    ],
)
def test_price_models_beat_median_baseline(
    spark, any_dir, data_dir, job, rows, lowest, highest, max_error_share
):
    labels = query_exact_result(any_dir, rows)
    is_training = labels.price.between(lowest, highest) & (labels.id % 5 != 0)
    predicted = result(job, spark, any_dir).set_axis(
        ["id", "split", "actual", "estimate"], axis=1
    )
    assert sorted(predicted.id) == sorted(labels.id[~is_training])
    assert predicted.estimate.between(lowest, highest).all()
    assert (predicted.actual.notna() == (predicted.split == "test")).all()
    if any_dir == data_dir:
        baseline_mae = (
            (predicted.actual - labels.price[is_training].median()).abs().mean()
        )
        assert (
            predicted.actual - predicted.estimate
        ).abs().mean() <= max_error_share * baseline_mae


def test_held_out_prices_do_not_leak_into_training(spark, tmp_path):
    def predict_prices(folder, held_out_price):
        listings = [
            (
                n,
                None,
                f"52.00{n % 7}",
                "4.0",
                "Entire home/apt",
                "2",
                str(n % 3),
                str(90 + n if n % 5 else held_out_price),
                None,
            )
            for n in range(40)
        ]
        predictions_df = predictions.predict_listing_price(
            spark, write_tables(folder, listings=listings)
        )
        return predictions_df.drop("actual_price").collect()

    assert_same_rows(
        predict_prices(tmp_path / "cheap", 10), predict_prices(tmp_path / "dear", 2000)
    )


def test_bedroom_imputation_beats_mode_baseline(spark, any_dir, data_dir):
    training_labels = query_exact_result(
        any_dir,
        "SELECT bedrooms FROM listing_rows WHERE bedrooms IS NOT NULL AND listing_id % 5 <> 0",
    ).bedrooms
    imputed = result(predictions.impute_bedrooms, spark, any_dir)
    assert imputed.predicted_bedrooms.isin(training_labels).all()
    if any_dir == data_dir:
        test_set = imputed[imputed.data_split == "test"]
        error_count = (test_set.predicted_bedrooms != test_set.actual_bedrooms).sum()
        assert (
            error_count
            <= 0.5 * (test_set.actual_bedrooms != training_labels.mode()[0]).sum()
        )


def test_predicts_postcodes_from_coordinates(spark, any_dir, data_dir):
    listings = query_exact_result(
        any_dir,
        "SELECT listing_id, latitude, longitude, is_full FROM listing_rows WHERE has_point",
    )
    predicted = result(predictions.learn_postcode_from_location, spark, any_dir).merge(
        listings
    )
    assert sorted(predicted.listing_id) == sorted(
        listings.listing_id[~listings.is_full | (listings.listing_id % 5 == 0)]
    )
    assert (
        predicted.groupby(["latitude", "longitude"]).predicted_postcode.nunique(
            dropna=False
        )
        == 1
    ).all()
    if any_dir == data_dir:
        test_set = predicted[predicted.data_split == "test"]
        assert (test_set.predicted_postcode == test_set.actual_postcode).mean() >= 0.78


def test_segments_are_compact_and_independent_of_file_layout(spark, any_dir, tmp_path):
    segments = result(predictions.segment_postcodes, spark, any_dir)
    medians = query_exact_result(
        any_dir,
        """
        FROM (SELECT code, median(rent_no) FROM rental_rows WHERE is_full AND rent_no > 0 GROUP BY code)
        JOIN (SELECT code, median(price), count(*) FROM listing_rows WHERE is_full AND price > 0 GROUP BY code)
        USING (code)
        """,
    )
    assert_same_rows(
        segments.drop(columns="segment").to_numpy().tolist(),
        medians.to_numpy().tolist(),
    )

    features = np.log(segments[["median_rent", "median_price", "listing_count"]])
    z_scores = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = z_scores.groupby(segments.segment).mean()
    squared_distances = (
        (z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == segments.segment).mean() >= 0.97
    assert squared_distances.min(axis=1).sum() <= 0.5 * (z_scores**2).sum().sum()
    rerun_df = predictions.segment_postcodes(
        spark, write_reordered_tables(any_dir, tmp_path, "rentals", "listings")
    )
    assert_same_rows(rerun_df.collect(), segments.to_numpy().tolist())


@pytest.mark.parametrize(
    ("values", "expected"),
    [([1.0], [0]), ([1.0, 1.0], [0, 0]), ([9.0, 1.0, 9.0], [1, 0, 1])],
)
def test_handles_fewer_distinct_rows_than_segments(spark, values, expected):
    df = frame(spark, list(enumerate(values)), "key bigint, value double")
    segmented_df = with_segments(df, "key", [col("value"), lit(1.0)], 5).orderBy("key")
    assert [row.segment for row in segmented_df.collect()] == expected


def test_forecasts_beat_last_month_baseline(spark, any_dir, data_dir):
    monthly_rents = query_exact_result(
        any_dir,
        """
        SELECT sector, date_trunc('month', crawled_at)::DATE AS month_start, avg(rent_no) AS rent FROM rental_rows
        WHERE is_full AND crawled_at IS NOT NULL AND rent_no BETWEEN 100 AND 10000 GROUP BY ALL ORDER BY month_start
        """,
    )
    last_rents = (
        monthly_rents[monthly_rents.month_start.astype(str) < "2025-04"]
        .groupby("sector")
        .rent.last()
    )
    forecasts = result(predictions.forecast_sector_rent, spark, any_dir).merge(
        monthly_rents, "left"
    )
    assert sorted(forecasts.sector) == sorted([*last_rents.index] * 3)
    assert np.allclose(forecasts.actual_rent, forecasts.rent, equal_nan=True)
    assert forecasts.forecast_rent.between(1, 1e6).all()
    if any_dir == data_dir:
        baseline_mae = (forecasts.rent - forecasts.sector.map(last_rents)).abs().mean()
        assert (
            forecasts.rent - forecasts.forecast_rent
        ).abs().mean() <= 0.85 * baseline_mae
