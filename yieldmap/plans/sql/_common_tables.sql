-- Tables that the statements share. DuckDB evaluates only those that a statement uses.
rental_numbers AS (
    SELECT *,
           _id[1] AS rental_id,
           nullif(upper(regexp_replace(postal_code, '[^0-9A-Za-z]', '', 'g')), '') AS code,
           try_cast(regexp_extract(rent, '[0-9]+') AS DOUBLE) AS rent_no,
           try_cast(regexp_extract(additional_costs_raw, '[0-9]+') AS DOUBLE) AS additional_no,
           try_cast(regexp_extract(registration_cost, '[0-9]+') AS DOUBLE) AS registration_no,
           try_cast(regexp_extract(area_sqm, '[0-9]+') AS DOUBLE) AS area_no
    FROM rentals
),
rental_rows AS (
    SELECT *,
           coalesce(regexp_full_match(code, '[0-9]{4}[A-Z]{2}'), false) AS is_full,
           left(code, 4) AS sector,
           coalesce(rent_no, 0) + coalesce(additional_no, 0) + coalesce(registration_no, 0) AS income
    FROM rental_numbers
),
whole_amounts AS (
    SELECT * EXCLUDE (whole_rent, whole_additional, whole_registration),
           whole_rent, coalesce(whole_rent, 0) + coalesce(whole_additional, 0) + coalesce(whole_registration, 0)
               AS whole_income
    FROM (
        SELECT * EXCLUDE (whole_rent, whole_additional, whole_registration),
               try_cast(replace(replace(regexp_extract(
                   regexp_replace(COLUMNS('^whole_.*'), '(?s)^.*?(?:€|EUR)[\s\x{A0}]*([0-9])', '\1'),
                   '[0-9]+(\.[0-9]{3})*(,[0-9]+)?'), '.', ''), ',', '.') AS DOUBLE) AS '\0'
        FROM (
            SELECT *, rent AS whole_rent, additional_costs_raw AS whole_additional, registration_cost AS whole_registration
            FROM rental_rows
        )
    )
),
delivered_listings AS (
    SELECT line_id,
           list_transform(
               regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
           ) AS fields
    FROM listing_lines
    WHERE regexp_matches(raw_line, '\S')
      AND raw_line <> 'zipcode,latitude,longitude,room_type,accommodates,bedrooms,price,review_scores_value'
),
all_listings AS (
    SELECT false AS is_delivered, listing_id, zipcode, latitude, longitude, room_type,
           accommodates, bedrooms, price, review_scores_value
    FROM listings
    UNION ALL
    SELECT true, line_id, fields[1], fields[2], fields[3], fields[4], fields[5], fields[6], fields[7], fields[8]
    FROM delivered_listings
),
listing_numbers AS (
    SELECT is_delivered, listing_id, zipcode, room_type, latitude AS latitude_text, longitude AS longitude_text,
           nullif(upper(regexp_replace(zipcode, '[^0-9A-Za-z]', '', 'g')), '') AS code,
           nullif(regexp_replace(regexp_extract(zipcode, '\b\d{4}\s*[A-Z]{2}\b'), '\s', '', 'g'), '') AS embedded,
           try_cast(regexp_extract(COLUMNS('^(latitude|longitude|accommodates|bedrooms|price|review_scores_value)$'),
                                   '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS '\1'
    FROM all_listings
),
typed_listings AS (
    SELECT *,
           coalesce(regexp_full_match(code, '[0-9]{4}[A-Z]{2}'), false) AS is_full,
           left(code, 4) AS sector,
           coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS has_point,
           coalesce(bedrooms = 1 OR room_type <> 'Private room', false) AS is_kept,
           if(room_type = 'Entire home/apt' AND coalesce(bedrooms, 0) = 0, price, price * bedrooms) AS income
    FROM listing_numbers
),
listing_rows AS (FROM typed_listings WHERE NOT is_delivered),
stated_incomes AS (
    SELECT 'rental' AS market, code, sector, income FROM rental_rows WHERE is_full
    UNION ALL
    SELECT 'listing', code, sector, income FROM listing_rows WHERE is_full AND is_kept
),
stated_comparison AS (
    SELECT code AS postal_code,
           count(*) FILTER (market = 'rental') AS rental_count,
           count(*) FILTER (market = 'listing') AS listing_count,
           avg(income) FILTER (market = 'rental') AS avg_rental_income,
           avg(income) FILTER (market = 'listing') AS avg_listing_income
    FROM stated_incomes
    GROUP BY code
),

-- Delivered lines and topic payloads, with their fields if they are one JSON object.
payloads AS (
    SELECT raw_line AS payload FROM rental_lines
    UNION
    SELECT try(decode(msg_value)) FROM rental_topic
),
payload_objects AS (
    SELECT payload, if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS document
    FROM payloads
),
payload_leaves AS (
    SELECT payload, regexp_replace(fullkey, '^\$\.|\[\d+\]|"', '', 'g') AS field_path, value ->> '$' AS leaf,
           CASE WHEN type LIKE '%INT' THEN if(try_cast(value AS BIGINT) IS NULL, 'double', 'long')
                WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type)
           END AS kind
    FROM payload_objects, json_tree(document)
    WHERE type NOT IN ('NULL', 'ARRAY', 'OBJECT')
),
payload_fields AS (
    SELECT payload,
           document ->> '$._id[0]' AS rental_id,
           document ->> 'postalCode' AS postal_code,
           document ->> 'rent' AS rent,
           document ->> 'additionalCostsRaw' AS additional_costs_raw,
           document ->> 'registrationCost' AS registration_cost,
           document ->> 'deposit' AS deposit,
           document ->> 'areaSqm' AS area_sqm,
           document ->> 'matchCapacity' AS match_capacity,
           document ->> 'availability' AS availability,
           document ->> 'description' AS description,
           timezone('UTC', try_strptime(regexp_extract(document ->> 'crawledAt', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'),
                                        '%Y-%m-%dT%H:%M:%SZ')) AS crawled_at
    FROM payload_objects
    WHERE document IS NOT NULL
),
parsed_documents AS (
    SELECT *,
           nullif(upper(regexp_replace(postal_code, '[^0-9A-Za-z]', '', 'g')), '') AS code,
           coalesce(regexp_full_match(code, '[0-9]{4}[A-Z]{2}'), false) AS is_full,
           try_cast(regexp_extract(rent, '[0-9]+') AS DOUBLE) AS rent_no,
           coalesce(rent_no, 0)
               + coalesce(try_cast(regexp_extract(additional_costs_raw, '[0-9]+') AS DOUBLE), 0)
               + coalesce(try_cast(regexp_extract(registration_cost, '[0-9]+') AS DOUBLE), 0) AS income
    FROM payload_fields
),
line_documents AS (FROM rental_lines JOIN parsed_documents ON payload = raw_line),
topic_records AS (
    SELECT *, CASE WHEN payload IS NOT NULL THEN 'ok' WHEN msg_value IS NULL THEN 'withdrawn' ELSE 'malformed' END AS status
    FROM rental_topic LEFT JOIN parsed_documents ON encode(payload) = msg_value
),

-- Postcode and district outlines, down to their edges, and the points that they contain.
district_collections AS (
    SELECT file_name, if(json_valid(geojson), geojson, NULL) AS collection FROM district_files
),
district_features AS (
    SELECT file_name, feature_no, feature, feature ->> '$.geometry.type' AS geometry_type,
           CASE geometry_type
               WHEN 'Polygon' THEN [try_cast(feature -> '$.geometry.coordinates' AS DOUBLE[][][])]
               WHEN 'MultiPolygon' THEN try_cast(feature -> '$.geometry.coordinates' AS DOUBLE[][][][])
           END AS polygons
    FROM district_collections, unnest(json_extract(collection, '$.features[*]')) WITH ORDINALITY AS f(feature, feature_no)
    WHERE (collection ->> 'type') = 'FeatureCollection'
),
outlines AS (
    SELECT 'postcode' AS kind, feature_id::VARCHAR AS outline, postcode AS label, polygons FROM postcode_areas
    UNION ALL
    SELECT 'district', file_name || '#' || feature_no, feature ->> '$.properties.code', polygons FROM district_features
),
outline_polygons AS (
    SELECT kind, outline, label, unnest(polygons) AS polygon, generate_subscripts(polygons, 1) AS polygon_no FROM outlines
),
outline_rings AS (
    SELECT kind, outline, label, polygon_no, unnest(polygon) AS ring, generate_subscripts(polygon, 1) AS ring_no
    FROM outline_polygons
),
outline_edges AS (
    SELECT kind, outline, label, polygon_no, ring_no, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (SELECT * EXCLUDE (ring), unnest(ring[1:-2]) AS a, unnest(ring[2:]) AS b FROM outline_rings)
    WHERE a <> b
),
all_points AS (
    SELECT latitude, longitude FROM typed_listings WHERE has_point
    UNION
    SELECT latitude, longitude FROM address_points WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
enclosing_rings AS (
    SELECT latitude, longitude, kind, outline, label, polygon_no, ring_no
    FROM all_points JOIN outline_edges ON latitude >= least(y1, y2) AND latitude < greatest(y1, y2)
    WHERE label IS NOT NULL AND longitude < x1 + (latitude - y1) * (x2 - x1) / (y2 - y1)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
),
containing AS (
    SELECT DISTINCT latitude, longitude, kind, label
    FROM enclosing_rings
    GROUP BY latitude, longitude, kind, label, outline, polygon_no
    HAVING max(ring_no) = 1
),
point_postcodes AS (
    SELECT latitude, longitude, min(label) AS located, list(label) AS candidates
    FROM containing WHERE kind = 'postcode' GROUP BY ALL
),
point_districts AS (
    SELECT latitude, longitude, min(label) AS district_code FROM containing WHERE kind = 'district' GROUP BY ALL
),
postcode_borders AS (
    SELECT a.label AS postcode_a, b.label AS postcode_b,
           count(DISTINCT [least([a.x1, a.y1], [a.x2, a.y2]), greatest([a.x1, a.y1], [a.x2, a.y2])]) AS shared_edges
    FROM outline_edges a JOIN outline_edges b
      ON least([a.x1, a.y1], [a.x2, a.y2]) = least([b.x1, b.y1], [b.x2, b.y2])
     AND greatest([a.x1, a.y1], [a.x2, a.y2]) = greatest([b.x1, b.y1], [b.x2, b.y2])
    WHERE a.kind = 'postcode' AND b.kind = 'postcode' AND a.label <> b.label
    GROUP BY ALL
),

-- Distances between listings and their surroundings. 0.0023 degrees of latitude are over 250 m.
sites AS (
    SELECT listing_id AS site_id, NULL AS site_postcode, latitude AS site_lat, longitude AS site_lon
    FROM listing_rows WHERE has_point
    UNION ALL
    SELECT NULL, postcode, latitude, longitude
    FROM address_points WHERE postcode IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
surroundings AS (
    SELECT listing_id, site_id, site_postcode,
           2 * 6371008.8 * asin(sqrt(least(1, pow(sin(radians(site_lat - latitude) / 2), 2)
               + cos(radians(latitude)) * cos(radians(site_lat)) * pow(sin(radians(site_lon - longitude) / 2), 2))))
               AS distance_m
    FROM listing_rows JOIN sites ON site_lat BETWEEN latitude - 0.0023 AND latitude + 0.0023
    WHERE has_point AND distance_m <= 250
),
nearest_addresses AS (
    SELECT listing_id, site_postcode AS nearest, distance_m
    FROM surroundings
    WHERE site_postcode IS NOT NULL AND distance_m <= 100
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY distance_m, site_postcode) = 1
),
repaired_listings AS (
    SELECT *, coalesce(if(is_full, code, embedded), upper(regexp_replace(located, '[^0-9A-Za-z]', '', 'g'))) AS repaired
    FROM typed_listings LEFT JOIN point_postcodes USING (latitude, longitude)
),
published_averages AS (
    SELECT 'rental' AS market, code AS postal_code, count(*) AS row_count, avg(income) AS avg_income
    FROM rental_rows GROUP BY ALL
    UNION ALL
    SELECT 'listing', repaired, count(*), avg(income) FROM repaired_listings WHERE is_kept AND NOT is_delivered GROUP BY ALL
),
published_comparison AS (
    SELECT postal_code, r.avg_income AS avg_rental_income, l.avg_income AS avg_listing_income
    FROM published_averages r JOIN published_averages l USING (postal_code)
    WHERE r.market = 'rental' AND l.market = 'listing'
),
service_answers AS (
    SELECT latitude AS latitude_text, longitude AS longitude_text, body,
           if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL) AS reply,
           reply ->> '$.address.postcode' AS answer
    FROM geocoder_replies
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY request_id DESC) = 1
)
