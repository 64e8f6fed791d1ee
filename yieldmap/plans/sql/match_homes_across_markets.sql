WITH adverts AS (
    SELECT rental_id, income, area_no, latitude, longitude, floor_no
    FROM rental_rows JOIN rental_locations USING (crawl_id)
    WHERE rental_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY crawl_id DESC) = 1
),
offers AS (FROM listing_rows JOIN listing_details USING (listing_id) WHERE has_point AND area_sqm > 0),
fits AS (
    SELECT rental_id, listing_id, a.income AS rental_income, l.income AS listing_income,
           2 * 6371008.8 * asin(sqrt(least(1, pow(sin(radians(l.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(l.latitude)) * pow(sin(radians(l.longitude - a.longitude) / 2), 2))))
               AS distance_m
    FROM adverts a JOIN offers l ON l.latitude BETWEEN a.latitude - 0.0002 AND a.latitude + 0.0002
    WHERE distance_m <= 15 AND 10 * abs(area_no - l.area_sqm) <= area_no AND coalesce(a.floor_no = l.floor_no, true)
)
SELECT rental_id, listing_id, distance_m, count(*) OVER (PARTITION BY rental_id) AS fitting_listings,
       count(*) OVER (PARTITION BY listing_id) AS fitting_adverts, rental_income, listing_income
FROM fits
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY distance_m, listing_id) = 1
