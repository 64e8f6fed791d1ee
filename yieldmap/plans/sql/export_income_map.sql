WITH classified AS (
    SELECT market, code, avg(income) AS mean,
           (5 * (rank() OVER (PARTITION BY market ORDER BY avg(income)) - 1) // count(*) OVER (PARTITION BY market) + 1)::INT
               AS class
    FROM stated_incomes WHERE income IS NOT NULL GROUP BY market, code
)
SELECT feature_id, postcode, r.mean AS avg_rental_income, r.class AS rental_class,
       l.mean AS avg_listing_income, l.class AS listing_class, len(flatten(flatten(polygons)))::INT AS vertex_count
FROM postcode_areas
LEFT JOIN classified r ON r.market = 'rental' AND r.code = postcode
LEFT JOIN classified l ON l.market = 'listing' AND l.code = postcode
WHERE postcode IS NOT NULL AND len(polygons) > 0
