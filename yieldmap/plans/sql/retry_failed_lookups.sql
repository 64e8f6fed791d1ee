WITH requests AS (
    SELECT latitude AS latitude_text, longitude AS longitude_text,
           row_number() OVER (PARTITION BY latitude, longitude ORDER BY request_id) AS attempt,
           if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL) AS reply
    FROM geocoder_replies
),
first_successes AS (
    SELECT latitude_text, longitude_text, attempt, reply ->> '$.address.postcode' AS answer
    FROM requests
    WHERE attempt <= 3 AND reply IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY latitude_text, longitude_text ORDER BY attempt) = 1
)
SELECT listing_id,
       CASE WHEN attempt IS NULL THEN 'error' WHEN answer IS NULL THEN 'miss' ELSE 'found' END AS outcome,
       if(latitude_text IS NULL OR longitude_text IS NULL, 0, coalesce(attempt, 3))::INTEGER AS attempts,
       upper(regexp_replace(answer, '[^0-9A-Za-z]', '', 'g')) AS postcode
FROM listing_rows LEFT JOIN first_successes USING (latitude_text, longitude_text)
WHERE NOT is_full AND embedded IS NULL
