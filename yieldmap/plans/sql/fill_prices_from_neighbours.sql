WITH RECURSIVE spread(postcode, hops, estimated_price) USING KEY (postcode) AS (
    SELECT code, 0, avg(price) FROM listing_rows WHERE price IS NOT NULL AND code IS NOT NULL GROUP BY code
    UNION ALL
    SELECT postcode_b, min(hops) + 1, avg(estimated_price)
    FROM spread JOIN postcode_borders ON postcode = postcode_a
    WHERE postcode_b NOT IN (SELECT postcode FROM recurring.spread)
    GROUP BY postcode_b
)
FROM (SELECT DISTINCT postcode FROM postcode_areas WHERE postcode IS NOT NULL) LEFT JOIN spread USING (postcode)
