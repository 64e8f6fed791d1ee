"""Impute missing market values, segment postcodes and forecast rents.

A fifth of the labelled rows, selected by id, is held out. Results mark these rows as ``test`` and include
their actual value. Unlabelled rows are marked as ``missing``; training rows are not returned.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    lower,
    sin,
    struct,
    trim,
    when,
)

from yieldmap.functions.income import (
    ENTIRE_HOME,
    PLAUSIBLE_PRICE_RANGE,
    PLAUSIBLE_RENT_RANGE,
    PRIVATE_ROOM,
    SHARED_ROOM,
)
from yieldmap.functions.numbers import first_number, plain_decimal
from yieldmap.functions.postcodes import parse_full_postcode, get_postcode_sector
from yieldmap.functions.times import month_from_number, month_number, utc_day
from yieldmap.models.commonest import predict_mode
from yieldmap.models.forecast import forecast_means
from yieldmap.models.local_prices import LocalPriceModel
from yieldmap.models.segments import with_segments
from yieldmap.operators.cleaning import (
    POINT_COLUMNS,
    filter_full_postcodes,
    parse_listing_numbers,
    with_coordinates,
)
from yieldmap.operators.joins import attach
from yieldmap.operators.proximity import find_nearest_sites
from yieldmap.operators.quantiles import exact_quantiles
from yieldmap.plans.inputs import read_listings_with_coordinates
from yieldmap.sources.tables import read_table
from yieldmap.workspace import materialise, run_concurrently

HOLDOUT_MODULUS = 5
# Knots of the piecewise-linear fit of rent against log floor area.
AREA_KNOTS_SQM = (6, 12, 25, 50, 150)
# Nested grid cells, about 1.7 km, 430 m and 110 m from north to south.
PLACE_CELLS_PER_DEGREE = {"quarter": 64, "block": 256, "street": 1024}


def predict_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit asking rent on size, location and time, and predict it where it is missing or implausible."""
    rentals = read_table(spark, data_dir, "rentals").select(
        "crawl_id",
        first_number("rent").alias("price"),
        first_number("area_sqm").alias("area"),
        first_number("match_capacity").alias("tenants"),
        parse_full_postcode("postal_code").alias("postcode"),
        (month_number(utc_day("crawled_at")) / 12).alias("year"),
    )
    rentals = materialise(rentals.distinct()).filter(col("area") > 0)

    log_area = log(_clamp(col("area"), 1, 1_000))
    year = col("year")
    features = [
        log_area,
        *(greatest(log_area - math.log(knot), lit(0.0)) for knot in AREA_KNOTS_SQM),
        log(_clamp(col("tenants"), 1, 10)),
        year.isNull(),
        year - 2025,
        sin(2 * math.pi * year),
        cos(2 * math.pi * year),
    ]
    examples = rentals.withColumns(
        {
            "features": _feature_array(features),
            "sector": get_postcode_sector("postcode"),
        }
    )
    return _predict_price(
        examples, "crawl_id", PLAUSIBLE_RENT_RANGE, ["sector", "postcode"], "rent"
    )


def predict_listing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit nightly price on room type, size, reviews and location, and predict it where it is missing or implausible."""
    listings = parse_listing_numbers(
        with_coordinates(read_table(spark, data_dir, "listings"))
    )
    room_type = _normalised_room_type()
    is_entire_home = coalesce(room_type == ENTIRE_HOME.lower(), lit(True))
    features = [
        is_entire_home,
        room_type == PRIVATE_ROOM.lower(),
        room_type == SHARED_ROOM.lower(),
        when(
            is_entire_home,
            log(_clamp(coalesce("bedrooms", col("accommodates") / 2), 1, 20)),
        ),
        log(_clamp(coalesce("accommodates", lit(2.0)), 1, 40)),
        col("review_scores_value").isNull(),
        _clamp(col("review_scores_value"), 0, 10),
    ]
    grid_cells = {
        name: when(
            col("lat").isNotNull(),
            struct(floor(col("lat") * scale), floor(col("lon") * scale)),
        )
        for name, scale in PLACE_CELLS_PER_DEGREE.items()
    }
    examples = listings.withColumns(
        {"features": _feature_array(features), **grid_cells}
    )
    examples = materialise(
        examples.select("listing_id", "price", "features", *grid_cells)
    )
    return _predict_price(
        examples, "listing_id", PLAUSIBLE_PRICE_RANGE, list(grid_cells), "price"
    )


def impute_bedrooms(
    spark: SparkSession, data_dir: str, min_listings: int = 5
) -> DataFrame:
    """Impute missing bedroom counts from room type, guest capacity and price, so that income can be calculated."""
    listings = parse_listing_numbers(read_table(spark, data_dir, "listings")).select(
        "listing_id",
        "bedrooms",
        "accommodates",
        _normalised_room_type().alias("kind"),
        floor(log2("price") * 2).alias("price_band"),
        _assign_data_split("listing_id", col("bedrooms").isNotNull()),
    )
    training, to_predict = _train_test_split(listings)
    groupings = [
        ["kind", "accommodates", "price_band"],
        ["kind", "accommodates"],
        ["accommodates"],
    ]
    predictions = predict_mode(
        training, to_predict, "bedrooms", groupings, min_listings, "predicted_bedrooms"
    )
    actual = col("bedrooms").alias("actual_bedrooms")
    return predictions.select("listing_id", "data_split", actual, "predicted_bedrooms")


def learn_postcode_from_location(
    spark: SparkSession, data_dir: str, radius_m: float = 150.0
) -> DataFrame:
    """Predict the most frequent postcode at the nearest training point, without using polygons or a service.

    The prediction is null if no training point lies within ``radius_m``.
    """
    listings = read_listings_with_coordinates(spark, data_dir).select(
        "listing_id", *POINT_COLUMNS, parse_full_postcode("zipcode").alias("label")
    )
    training, to_predict = _train_test_split(
        listings.select("*", _assign_data_split("listing_id", col("label").isNotNull()))
    )
    label_counts = training.groupBy(*POINT_COLUMNS, "label").count()
    most_frequent_label = F.min(struct((-col("count")).alias("rarity"), "label"))[
        "label"
    ]
    training_points = label_counts.groupBy(*POINT_COLUMNS).agg(
        most_frequent_label.alias("predicted_postcode")
    )
    nearest = find_nearest_sites(
        to_predict.select(*POINT_COLUMNS).distinct(),
        training_points,
        radius_m,
        "predicted_postcode",
    )
    return attach(to_predict, nearest, POINT_COLUMNS).select(
        "listing_id",
        "data_split",
        col("label").alias("actual_postcode"),
        "predicted_postcode",
    )


def segment_postcodes(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster postcodes into market segments by median rent, median nightly price and short-stay supply.

    Segment 0 has the lowest rents.
    """

    def compute_medians(
        table: str, postcode_col: str, amount: Column, output_col: str
    ) -> DataFrame:
        df = filter_full_postcodes(read_table(spark, data_dir, table), postcode_col)
        return exact_quantiles(
            df, ["postal_code"], when(amount > 0, amount), {output_col: 0.5}
        )

    rents, prices = run_concurrently(
        spark,
        lambda: compute_medians(
            "rentals", "postal_code", first_number("rent"), "median_rent"
        ),
        lambda: compute_medians(
            "listings", "zipcode", plain_decimal("price"), "median_price"
        ),
    )
    postcodes = rents.select("postal_code", "median_rent").join(
        prices.select(
            "postal_code", "median_price", col("row_count").alias("listing_count")
        ),
        "postal_code",
    )
    features = [log(name) for name in ("median_rent", "median_price", "listing_count")]
    return with_segments(postcodes, "postal_code", features, segments)


def forecast_sector_rent(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2025, 4, 1),
    months: int = 3,
) -> DataFrame:
    """Forecast each sector's mean asking rent from the months before ``first_month``, and include the actual values."""
    rent = first_number("rent")
    monthly_totals = materialise(
        filter_full_postcodes(read_table(spark, data_dir, "rentals"))
        .filter(col("crawled_at").isNotNull() & rent.between(*PLAUSIBLE_RENT_RANGE))
        .groupBy("sector", month_number(utc_day("crawled_at")).alias("month"))
        .agg(F.sum(rent).alias("total"), count("*").alias("rows"))
    )
    origin = first_month.year * 12 + first_month.month - 1
    forecasts = forecast_means(
        monthly_totals.filter(col("month") < origin),
        "sector",
        range(origin, origin + months),
    )
    return forecasts.join(monthly_totals, ["sector", "month"], "left").select(
        "sector",
        month_from_number(col("month")).alias("month_start"),
        (col("total") / col("rows")).alias("actual_rent"),
        col("forecast").alias("forecast_rent"),
    )


def _predict_price(
    examples: DataFrame,
    id_col: str,
    plausible_range: tuple[int, int],
    location_cols: list[str],
    target_name: str,
) -> DataFrame:
    training, to_predict = _train_test_split(
        examples.select(
            "*", _assign_data_split(id_col, col("price").between(*plausible_range))
        )
    )
    predictions = LocalPriceModel.fit(training, location_cols).predict(
        to_predict, f"predicted_{target_name}"
    )
    actual = when(col("data_split") == "test", col("price"))
    return predictions.select(
        id_col,
        "data_split",
        actual.alias(f"actual_{target_name}"),
        f"predicted_{target_name}",
    )


def _assign_data_split(id_col: str, is_labelled: Column) -> Column:
    labelled_split = when(col(id_col) % HOLDOUT_MODULUS == 0, "test").otherwise("train")
    return when(is_labelled, labelled_split).otherwise("missing").alias("data_split")


def _train_test_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_training = col("data_split") == "train"
    return df.filter(is_training), df.filter(~is_training)


def _normalised_room_type() -> Column:
    return lower(trim("room_type"))


def _clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp the value to the bounds so that a data entry error cannot dominate a fit. Null becomes the lower bound."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def _feature_array(features: list[Column]) -> Column:
    return array(*(coalesce(feature.cast("double"), lit(0.0)) for feature in features))
