WITH priced AS (
    SELECT listing_id, sector, room_type, price, count(*) OVER peers AS n,
           quantile_cont(price, 0.25) OVER peers AS q1, quantile_cont(price, 0.75) OVER peers AS q3
    FROM listing_rows WHERE is_full AND price IS NOT NULL
    WINDOW peers AS (PARTITION BY sector, room_type)
)
SELECT listing_id, sector, room_type, price, q1 - 3 * (q3 - q1) AS low_fence, q3 + 3 * (q3 - q1) AS high_fence
FROM priced WHERE n >= 8 AND (price < low_fence OR price > high_fence)
