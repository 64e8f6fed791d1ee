SELECT postcode, district_code, count(*) AS address_count,
       count(*) / sum(count(*)) OVER (PARTITION BY postcode) AS share,
       row_number() OVER (PARTITION BY postcode ORDER BY count(*) DESC, district_code NULLS LAST) = 1 AS is_main
FROM (SELECT DISTINCT * FROM address_points) LEFT JOIN point_districts USING (latitude, longitude)
WHERE postcode IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY postcode, district_code
