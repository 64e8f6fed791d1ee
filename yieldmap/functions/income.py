"""Income expressions for rentals and listings, computed from cleaned numeric columns.

Rental income is monthly and listing income is nightly. Each ranks postcodes within its own
market; the difference between the two is only meaningful once converted to booked nights.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

ENTIRE_HOME = "Entire home/apt"
PRIVATE_ROOM = "Private room"
SHARED_ROOM = "Shared room"

# Monthly rents and nightly prices outside these bounds are placeholders or data entry errors.
PLAUSIBLE_RENT_RANGE = (100, 10_000)
PLAUSIBLE_PRICE_RANGE = (10, 2_000)


def rental_income() -> Column:
    """Return rent plus additional and registration costs. The deposit is refundable, so it is excluded."""
    return col("rent") + col("additional_costs") + col("registration_cost")


def listing_income() -> Column:
    """Return price times bedrooms, or just the price for a studio (an entire home with zero or null bedrooms)."""
    is_studio = (col("room_type") == ENTIRE_HOME) & (
        coalesce("bedrooms", lit(0.0)) == 0
    )
    return when(is_studio, col("price")).otherwise(col("price") * col("bedrooms"))


def inconsistent_private_room() -> Column:
    """Flag private rooms without exactly one bedroom; null if missing values leave the result undetermined."""
    return (col("room_type") == PRIVATE_ROOM) & (col("bedrooms") != 1)
