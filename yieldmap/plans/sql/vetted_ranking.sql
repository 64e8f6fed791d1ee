WITH RECURSIVE links AS (
    SELECT own.listing_id AS a, site_id AS b
    FROM listing_rows own JOIN surroundings USING (listing_id) JOIN listing_rows other ON other.listing_id = site_id
    WHERE distance_m <= 15 AND own.room_type = other.room_type AND own.accommodates = other.accommodates
      AND own.bedrooms = other.bedrooms AND own.price = other.price
),
reach AS (FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a),
latest AS (
    FROM whole_amounts WHERE rental_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY crawled_at DESC NULLS LAST, crawl_id DESC) = 1
),
r AS (
    SELECT code AS postal_code, count(*) AS rental_count, median(whole_income) AS median_rental_income
    FROM latest WHERE is_full AND whole_rent BETWEEN 100 AND 10000 GROUP BY ALL
),
l AS (
    SELECT repaired AS postal_code, count(*) AS listing_count, median(income) AS median_listing_income
    FROM repaired_listings
    WHERE NOT is_delivered AND is_kept AND price BETWEEN 10 AND 2000 AND income > 0
      AND listing_id NOT IN (SELECT a FROM reach WHERE b < a)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY median_listing_income DESC, postal_code) AS rank_no, *,
       median_rental_income / median_listing_income AS nights_per_month
FROM r JOIN l USING (postal_code)
WHERE rental_count >= 3 AND listing_count >= 3
