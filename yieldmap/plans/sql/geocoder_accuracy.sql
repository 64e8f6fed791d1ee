WITH answers AS (
    SELECT code, unnest(['polygon', 'nearest', 'service']) AS method,
           nullif(upper(regexp_replace(unnest([located, nearest, answer]), '[^0-9A-Za-z]', '', 'g')), '') AS given
    FROM listing_rows
    LEFT JOIN point_postcodes USING (latitude, longitude)
    LEFT JOIN nearest_addresses USING (listing_id)
    LEFT JOIN service_answers USING (latitude_text, longitude_text)
    WHERE is_full
)
SELECT method, count(code) AS listing_count, count(given) AS answered,
       count(*) FILTER (left(given, 4) = left(code, 4)) AS same_sector,
       count(*) FILTER (given = code) AS same_postcode,
       same_postcode / nullif(answered, 0) AS accuracy
FROM (VALUES ('polygon'), ('nearest'), ('service')) AS methods(method) LEFT JOIN answers USING (method)
GROUP BY method
