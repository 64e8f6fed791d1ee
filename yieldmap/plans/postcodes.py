"""Extract, geocode, repair and validate listing postcodes."""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from yieldmap.functions.postcodes import (
    CLASSES_TO_GEOCODE,
    embedded_postcode,
    extract_postcode,
    parse_full_postcode,
    normalise_postcode,
    postcode_class,
    get_postcode_sector,
)
from yieldmap.functions.times import utc_day
from yieldmap.operators.cleaning import (
    POINT_COLUMNS,
    filter_full_postcodes,
    filter_valid_coordinates,
    with_coordinates,
)
from yieldmap.operators.containment import join_containing_areas, index_areas
from yieldmap.operators.geocoding import (
    COORDINATE_COLUMNS,
    find_nearest_address,
    score_geocoder,
    with_repaired_postcode,
)
from yieldmap.operators.income import (
    pooled_count,
    pooled_mean,
    aggregate_repaired_income_totals,
    with_listing_income,
)
from yieldmap.operators.joins import attach
from yieldmap.operators.lookup import (
    Resolver,
    make_nth_response_resolver,
    make_response_log_resolver,
    parse_postcode_responses,
    resolve_with_cache,
)
from yieldmap.operators.pacing import RequestPolicy, Service, request_all
from yieldmap.operators.ranking import top_k_per_group
from yieldmap.plans.inputs import (
    build_address_geocoder,
    build_spatial_geocoder,
    build_polygon_geocoder,
    build_service_geocoder,
)
from yieldmap.sources.incremental import IncrementalTable
from yieldmap.sources.tables import read_table
from yieldmap.workspace import materialise, new_scratch_dir, run_concurrently

_HTTP_OK = 200


def classify_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listing's postcode by the repair it needs, and flag those that require geocoding."""
    listings = read_table(spark, data_dir, "listings")
    classified = listings.select(
        "listing_id", postcode_class("zipcode").alias("postcode_class")
    )
    return classified.withColumn(
        "needs_geocoding", col("postcode_class").isin(*CLASSES_TO_GEOCODE)
    )


def extract_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loose match, strict match and normalised form of each listing's ``zipcode``."""
    return read_table(spark, data_dir, "listings").select(
        "listing_id",
        extract_postcode("zipcode", strict=False).alias("loose_match"),
        extract_postcode("zipcode", strict=True).alias("strict_match"),
        normalise_postcode("zipcode").alias("normalised"),
    )


def geocode_point_in_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest postcode whose polygon contains each listing, and the number of distinct candidates."""
    listings = with_coordinates(read_table(spark, data_dir, "listings"))
    geocoded_points = (
        _find_containing_postcodes(
            spark, data_dir, listings.select(*POINT_COLUMNS).dropna().distinct()
        )
        .groupBy(*POINT_COLUMNS)
        .agg(
            F.min("postcode").alias("postcode"),
            count_distinct("postcode").alias("candidates"),
        )
    )
    candidate_count = zeroifnull("candidates").cast("int").alias("candidate_count")
    return attach(listings, geocoded_points, POINT_COLUMNS).select(
        "listing_id", "postcode", candidate_count
    )


def geocode_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postcode and distance of each listing's nearest known address within 100 m."""
    listings = with_coordinates(read_table(spark, data_dir, "listings"))
    addresses = read_table(spark, data_dir, "address_points")
    geocoded_points = find_nearest_address(
        listings.select(*POINT_COLUMNS).dropna().distinct(), addresses
    )
    return attach(listings, geocoded_points, POINT_COLUMNS).select(
        "listing_id", "postcode", "distance_m"
    )


def repair_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listing's postcode from its text, containing polygon or nearest address, and record the method."""
    listings = read_table(spark, data_dir, "listings").select(
        "listing_id", "zipcode", *COORDINATE_COLUMNS
    )
    repaired = with_repaired_postcode(listings, build_spatial_geocoder(spark, data_dir))
    return repaired.select("listing_id", col("postal_code").alias("postcode"), "method")


def enrich_by_lookup(
    spark: SparkSession,
    data_dir: str,
    resolver: Resolver | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Look up listings without a full postcode in a geocoding service, once per distinct point.

    The default resolver replays the service's response log. Responses are cached in ``work_dir``, and a
    failed lookup is reported in its row instead of failing the job.
    """
    resolver = resolver or make_response_log_resolver(
        read_table(spark, data_dir, "geocoder_replies")
    )
    cache = IncrementalTable(
        spark, f"{work_dir or new_scratch_dir(spark, 'lookup')}/geocoder_answers"
    )
    listings = read_table(spark, data_dir, "listings")
    has_full_postcode = parse_full_postcode("zipcode").isNotNull()

    to_geocode = listings.filter(~has_full_postcode)
    responses = parse_postcode_responses(
        resolve_with_cache(to_geocode.select(*COORDINATE_COLUMNS), resolver, cache)
    )
    lookup_results = attach(to_geocode, responses, COORDINATE_COLUMNS).select(
        "listing_id",
        coalesce("outcome", lit("error")).alias("outcome"),
        "postcode",
        when(col("outcome").isNull(), "no coordinates")
        .otherwise(col("error_text"))
        .alias("error_text"),
    )
    skipped = listings.filter(has_full_postcode).select(
        "listing_id", lit("skipped").alias("outcome")
    )
    return lookup_results.unionByName(skipped, allowMissingColumns=True)


def retry_failed_lookups(
    spark: SparkSession,
    data_dir: str,
    resolver: Resolver | None = None,
    work_dir: str | None = None,
    runs: int = 3,
) -> DataFrame:
    """Geocode listings with no postcode in their text over several runs, retrying only the failed lookups.

    The default resolver replays each point's logged responses in order. Returns each such listing's
    ``outcome``, the number of ``attempts`` for its point, and the normalised ``postcode`` if found.
    """
    response_log = read_table(spark, data_dir, "geocoder_replies")
    cache = IncrementalTable(
        spark, f"{work_dir or new_scratch_dir(spark, 'lookup')}/geocoder_answers"
    )
    to_geocode = materialise(
        _read_listings_without_postcode(spark, data_dir).select(
            "listing_id", *COORDINATE_COLUMNS
        )
    )
    for run in range(1, runs + 1):
        run_resolver = resolver or make_nth_response_resolver(response_log, run)
        responses = resolve_with_cache(
            to_geocode.select(*COORDINATE_COLUMNS),
            run_resolver,
            cache,
            retry_failed=True,
        )
    return attach(
        to_geocode, parse_postcode_responses(responses), COORDINATE_COLUMNS
    ).select(
        "listing_id",
        coalesce("outcome", lit("error")).alias("outcome"),
        coalesce("attempts", lit(0)).alias("attempts"),
        normalise_postcode("postcode").alias("postcode"),
    )


def pace_geocoder_requests(
    spark: SparkSession,
    data_dir: str,
    service: Service | None = None,
    pace: RequestPolicy | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Send rate-limited geocoding requests for listings without a postcode and return one row per request.

    Without a ``service`` this is a dry run, in which a point's n-th request gets its n-th logged response. Without
    ``pace``, the rate limit is a third of the points per second. A run resumes from the request log in ``work_dir``.
    """
    points = materialise(
        _read_listings_without_postcode(spark, data_dir)
        .select(*COORDINATE_COLUMNS)
        .dropna()
        .distinct()
    )
    pace = pace or RequestPolicy(per_second=math.ceil(points.count() / 3) or 1)
    request_log = IncrementalTable(
        spark, f"{work_dir or new_scratch_dir(spark, 'lookup')}/geocoder_requests"
    )

    def with_logged_response(requests: DataFrame) -> DataFrame:
        response_log = read_table(spark, data_dir, "geocoder_replies")
        ranked_responses = top_k_per_group(
            response_log,
            COORDINATE_COLUMNS,
            ["request_id"],
            pace.attempts,
            "attempt_no",
        )
        return requests.join(
            ranked_responses.select(*requests.columns, col("body").alias("logged")),
            requests.columns,
            "left",
        )

    if service:
        requests = request_all(points, service, request_log, pace)
    else:
        requests = request_all(
            points,
            lambda latitude, longitude, logged: logged,
            request_log,
            pace,
            with_logged_response,
        )
    return parse_postcode_responses(requests).select(
        *COORDINATE_COLUMNS, "attempt_no", "outcome", "postcode", "asked_at"
    )


def postcode_location_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings that fall inside a postcode polygon, but not the polygon of their stated full postcode."""
    listings = filter_valid_coordinates(
        filter_full_postcodes(read_table(spark, data_dir, "listings"), "zipcode")
    )
    stated_postcodes = listings.select(
        "listing_id", col("postal_code").alias("stated"), *POINT_COLUMNS
    )
    join_keys = ["stated", *POINT_COLUMNS]
    mismatches = (
        _find_containing_postcodes(
            spark, data_dir, stated_postcodes.select(*join_keys).distinct()
        )
        .groupBy(*join_keys)
        .agg(
            F.min("postcode").alias("located"),
            bool_or(col("postcode") == col("stated")).alias("confirmed"),
        )
        .filter(~col("confirmed"))
    )
    same_sector = (
        get_postcode_sector("stated") == get_postcode_sector("located")
    ).alias("same_sector")
    return attach(stated_postcodes, mismatches, join_keys, "inner").select(
        "listing_id", "stated", "located", same_sector
    )


def repair_effect_on_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare listing count and mean income per postcode before and after text- and polygon-based postcode repair."""
    listings = with_listing_income(read_table(spark, data_dir, "listings"))
    totals = aggregate_repaired_income_totals(
        listings, build_polygon_geocoder(spark, data_dir)
    )
    had_full_postcode = col("method") == "kept"
    return (
        totals.filter(col("postal_code").isNotNull())
        .groupBy("postal_code")
        .agg(
            pooled_count(had_full_postcode).alias("count_before"),
            pooled_count().alias("count_after"),
            pooled_mean(had_full_postcode).alias("avg_before"),
            pooled_mean().alias("avg_after"),
        )
    )


def geocoder_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the polygon, nearest-address and service geocoders on listings that state a full postcode.

    Use the scores to choose a fallback order. Some stated postcodes are wrong, so no method reaches an ``accuracy`` of 1.
    """
    listings = filter_full_postcodes(read_table(spark, data_dir, "listings"), "zipcode")
    labelled_points = materialise(
        listings.groupBy(*COORDINATE_COLUMNS, "postal_code").agg(
            count("*").alias("listings")
        )
    )
    geocoders = {
        "polygon": build_polygon_geocoder(spark, data_dir),
        "nearest": build_address_geocoder(spark, data_dir),
        "service": build_service_geocoder(
            spark, data_dir, new_scratch_dir(spark, "lookup")
        ),
    }
    scores = run_concurrently(
        spark,
        *(
            partial(score_geocoder, labelled_points, geocoder)
            for geocoder in geocoders.values()
        ),
    )
    method_scores = [
        score.select(lit(method).alias("method"), "*")
        for method, score in zip(geocoders, scores, strict=True)
    ]
    return reduce(DataFrame.union, method_scores).withColumn(
        "accuracy", try_divide("same_postcode", "answered")
    )


def geocoder_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geocoding service requests by outcome for each UTC day.

    A request is ``needless`` if an earlier one had already found a postcode for the same coordinates.
    """
    response_log = read_table(spark, data_dir, "geocoder_replies").withColumn(
        "error", lit(None).cast("string")
    )
    requests = materialise(
        parse_postcode_responses(response_log).drop("postcode", "error_text")
    )
    outcome = col("outcome")
    first_successes = (
        requests.filter(outcome == "found")
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.min("request_id").alias("first_found"))
    )
    return (
        attach(requests, first_successes, COORDINATE_COLUMNS)
        .groupBy(utc_day("fetched_at").alias("request_day"))
        .agg(
            count("*").alias("request_count"),
            count_if(col("http_status").isNull()).alias("timed_out"),
            count_if(col("http_status") != _HTTP_OK).alias("refused"),
            count_if(outcome == "found").alias("found"),
            count_if(outcome == "miss").alias("missed"),
            count_if(col("request_id") > col("first_found")).alias("needless"),
        )
    )


def _read_listings_without_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = read_table(spark, data_dir, "listings")
    return listings.filter(
        coalesce(parse_full_postcode("zipcode"), embedded_postcode("zipcode")).isNull()
    )


def _find_containing_postcodes(
    spark: SparkSession, data_dir: str, points: DataFrame
) -> DataFrame:
    return join_containing_areas(
        points,
        index_areas(read_table(spark, data_dir, "postcode_areas"), "postcode"),
        "postcode",
    )
