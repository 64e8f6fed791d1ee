"""Record linkage between adverts and listings that may describe the same home, by location, floor and area.

Where listings are sparse, an advert has a bounded number of neighbours and is compared with each. Where adverts are
sparse too, the full advert row is carried through that join, so the many unmatched adverts are shuffled only once.
Elsewhere, adverts are grouped by profile for the search, and the result is joined back to them.

In dense cells, floor and area are encoded as a few blocking keys per offer, such that an advert and a listing share
exactly one key if they match, and none otherwise. Matching then reduces to a radius search within each block, which
counts dense clusters by their bounding boxes. The matching pairs in dense cells are therefore never enumerated.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    explode,
    flatten,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    sequence,
    struct,
    transform,
    when,
)

from yieldmap.operators.cleaning import POINT_COLUMNS
from yieldmap.operators.joins import attach
from yieldmap.operators.proximity import (
    partial_aggregate_within_radius,
    find_nearest_sites,
    pairs_within,
    split_sites_and_origins_by_density,
    split_points_by_density,
)
from yieldmap.workspace import materialise, run_concurrently, stored

PROFILE_COLUMNS = [*POINT_COLUMNS, "floor_no", "area_sqm"]

_BLOCKING_KEYS = ["floor_key", "area_key"]
_MAX_SPARSE_PROFILES = 64


@dataclass(frozen=True)
class MatchTolerance:
    """Maximum distance and area difference for a match, the latter as a percentage of the advert's area."""

    radius_m: float = 15.0
    area_percent: int = 10


def match_offers(
    adverts: DataFrame,
    listings: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Return each matched advert with its nearest matching ``listing_id`` (lowest on ties) and ``distance_m``.

    Both inputs need ``PROFILE_COLUMNS``, with coordinates and a positive integer area. A listing matches if it is
    within the distance and area tolerances and on the same floor; a null floor matches any floor.
    ``fitting_listings`` counts the listings that match the advert, and ``fitting_adverts`` the adverts that match
    its nearest matching listing. ``adverts`` is scanned several times.
    """
    listing_profiles = listings.groupBy(*PROFILE_COLUMNS).agg(
        count("*").alias("fitting_listings"), F.min("listing_id").alias("listing_id")
    )
    listing_profiles = stored(listing_profiles, "listing-profiles")
    sparse_listings, dense_listings, remaining_adverts, adverts_near_dense = (
        split_sites_and_origins_by_density(
            adverts, listing_profiles, tolerance.radius_m, _MAX_SPARSE_PROFILES
        )
    )
    sparse_adverts, dense_adverts = split_points_by_density(remaining_adverts)
    adverts_to_group = adverts_near_dense.unionByName(dense_adverts)
    adverts_with_id = sparse_adverts.withColumns(
        {"_advert_no": monotonically_increasing_id(), "fitting_adverts": lit(1)}
    )
    adverts_and_profiles = stored(
        adverts_with_id.unionByName(
            _count_adverts_by_profile(adverts_to_group), allowMissingColumns=True
        ),
        "adverts-and-profiles",
    )
    pairs, (candidates, listing_counts, advert_counts) = run_concurrently(
        adverts.sparkSession,
        lambda: stored(
            _find_matching_pairs(adverts_and_profiles, sparse_listings, tolerance),
            "fitting-pairs",
        ),
        lambda: _search_dense_cells(
            materialise(_count_adverts_by_profile(adverts_near_dense)),
            materialise(dense_listings),
            tolerance,
        ),
    )
    advert_pairs = pairs.filter("_advert_no IS NOT NULL")
    profile_pairs = pairs.filter("_advert_no IS NULL")

    def union_pairs(dense_results: DataFrame, sparse_pairs: DataFrame) -> DataFrame:
        return dense_results.unionByName(sparse_pairs.select(*dense_results.columns))

    def sum_counts(
        counts: DataFrame, group_columns: list[str], count_column: str
    ) -> DataFrame:
        return counts.groupBy(*group_columns).agg(
            F.sum(count_column).alias(count_column)
        )

    rank_columns = ["distance_m", "listing_id"]
    best_matches = (
        union_pairs(candidates, profile_pairs)
        .groupBy(*PROFILE_COLUMNS)
        .agg(F.min(struct(*rank_columns)).alias("best"))
    )
    match_counts = sum_counts(
        union_pairs(listing_counts, profile_pairs), PROFILE_COLUMNS, "fitting_listings"
    )
    grouped_matches = attach(
        adverts_to_group,
        attach(
            best_matches.select(*PROFILE_COLUMNS, "best.*"),
            match_counts,
            PROFILE_COLUMNS,
        ),
        PROFILE_COLUMNS,
        "inner",
    )
    sparse_matches = advert_pairs.groupBy("_advert_no").agg(
        min_by(struct(*adverts.columns, *rank_columns), struct(*rank_columns)).alias(
            "best"
        ),
        F.sum("fitting_listings").alias("fitting_listings"),
    )
    matches = grouped_matches.unionByName(
        sparse_matches.select("best.*", "fitting_listings")
    )
    return attach(
        matches,
        sum_counts(
            union_pairs(advert_counts, pairs), ["listing_id"], "fitting_adverts"
        ),
        ["listing_id"],
    )


def _count_adverts_by_profile(adverts: DataFrame) -> DataFrame:
    return adverts.groupBy(*PROFILE_COLUMNS).agg(count("*").alias("fitting_adverts"))


def _find_matching_pairs(
    adverts_and_profiles: DataFrame,
    listing_profiles: DataFrame,
    tolerance: MatchTolerance,
) -> DataFrame:
    """Join each advert or advert profile to every matching listing profile."""
    sites = listing_profiles.withColumnsRenamed(
        {"floor_no": "listing_floor", "area_sqm": "listing_area"}
    )
    floor_matches = coalesce(col("floor_no") == col("listing_floor"), lit(True))
    area_matches = F.abs(col("area_sqm") - col("listing_area")) <= _area_tolerance(
        tolerance.area_percent
    )
    pairs = pairs_within(adverts_and_profiles, sites, tolerance.radius_m).filter(
        floor_matches & area_matches
    )
    return pairs.select(
        *adverts_and_profiles.columns, "listing_id", "distance_m", "fitting_listings"
    )


def _search_dense_cells(
    advert_profiles: DataFrame, listing_profiles: DataFrame, tolerance: MatchTolerance
) -> list[DataFrame]:
    """Return each advert profile's nearest-listing candidates, and partial match counts per profile and per listing."""
    keyed_adverts = _keyed(
        advert_profiles,
        _advert_floor_keys(),
        _advert_area_range_keys(tolerance.area_percent),
    )
    keyed_listings = _keyed(
        listing_profiles,
        _listing_floor_keys(),
        _listing_area_range_keys(tolerance.area_percent),
    )

    def compute_partial_counts(
        origins: DataFrame,
        sites: DataFrame,
        group_columns: list[str],
        count_column: str,
    ) -> DataFrame:
        origin_points = origins.select(
            *(name for name in group_columns if name not in POINT_COLUMNS),
            *POINT_COLUMNS,
            *_BLOCKING_KEYS
        )
        partial_counts = partial_aggregate_within_radius(
            origin_points,
            sites.select(*POINT_COLUMNS, *_BLOCKING_KEYS, count_column),
            tolerance.radius_m,
            {count_column: F.sum},
            _BLOCKING_KEYS,
        )
        return partial_counts.select(*group_columns, count_column)

    def find_nearest_candidates() -> DataFrame:
        sites = keyed_listings.select(*POINT_COLUMNS, *_BLOCKING_KEYS, "listing_id")
        nearest_per_key = find_nearest_sites(
            keyed_adverts.select(*PROFILE_COLUMNS, *_BLOCKING_KEYS),
            sites,
            tolerance.radius_m,
            "listing_id",
            keys=_BLOCKING_KEYS,
        )
        return materialise(
            nearest_per_key.select(*PROFILE_COLUMNS, "distance_m", "listing_id")
        )

    return run_concurrently(
        advert_profiles.sparkSession,
        find_nearest_candidates,
        lambda: compute_partial_counts(
            keyed_adverts, keyed_listings, PROFILE_COLUMNS, "fitting_listings"
        ),
        lambda: compute_partial_counts(
            keyed_listings, keyed_adverts, ["listing_id"], "fitting_adverts"
        ),
    )


def _area_tolerance(percent: int) -> Column:
    return F.floor(col("area_sqm") * percent / 100)


def _keyed(profiles: DataFrame, floor_keys: Column, area_keys: Column) -> DataFrame:
    return profiles.withColumn("area_key", explode(area_keys)).withColumn(
        "floor_key", explode(floor_keys)
    )


def _advert_floor_keys() -> Column:
    floor = col("floor_no").cast("string")
    return when(floor.isNull(), array(lit("any"))).otherwise(
        array(floor, lit("unknown"))
    )


def _listing_floor_keys() -> Column:
    return array(coalesce(col("floor_no").cast("string"), lit("unknown")), lit("any"))


def _advert_area_range_keys(percent: int) -> Column:
    """Return keys for the fewest dyadic (aligned, power-of-two) ranges that exactly cover an advert's area interval."""
    area = col("area_sqm")
    area_tolerance = _area_tolerance(percent)

    def boundary_range_keys(width: Column) -> Column:
        first = ceil((area - area_tolerance) / width)
        last = F.floor((area + area_tolerance + 1) / width) - 1
        # Keep a boundary range unless a range at the next level up already covers it.
        boundary_indices = [when(first % 2 == 1, first), when(last % 2 == 0, last)]
        return array(
            *(
                when(first <= last, _range_key(range_index, width))
                for range_index in boundary_indices
            )
        )

    return array_compact(
        flatten(
            transform(_powers_of_two_up_to(2 * area_tolerance + 1), boundary_range_keys)
        )
    )


def _listing_area_range_keys(percent: int) -> Column:
    """Return keys for the dyadic ranges containing a listing's area, up to the widest a matching advert could use."""
    area = col("area_sqm")
    widths = _powers_of_two_up_to(2 * area * percent / (100 - percent) + 1)
    return transform(widths, lambda width: _range_key(F.floor(area / width), width))


def _powers_of_two_up_to(max_width: Column) -> Column:
    # Add 0.5 so that floating-point error in log2 cannot drop the top level.
    levels = sequence(lit(0), F.floor(log2(max_width + 0.5)).cast("int"))
    return transform(levels, lambda level: F.pow(lit(2), level).cast("long"))


def _range_key(range_index: Column, width: Column) -> Column:
    """Return twice the range's midpoint, which uniquely identifies a dyadic range."""
    return (2 * range_index + 1) * width
