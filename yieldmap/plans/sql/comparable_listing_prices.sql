WITH comparables AS (
    SELECT own.listing_id, site_id, other.price,
           row_number() OVER (PARTITION BY own.listing_id ORDER BY distance_m, site_id) AS place
    FROM listing_rows own JOIN surroundings USING (listing_id) JOIN listing_rows other ON other.listing_id = site_id
    WHERE site_id <> own.listing_id AND other.room_type = own.room_type AND other.price > 0
    QUALIFY place <= 5
)
SELECT listing_id, count(site_id)::INT AS comparable_count, arg_min(site_id, place) AS nearest_id,
       median(comparables.price) AS median_price
FROM listing_rows LEFT JOIN comparables USING (listing_id)
WHERE has_point AND room_type IS NOT NULL
GROUP BY listing_id
