WITH RECURSIVE links AS (
    SELECT own.listing_id AS a, site_id AS b
    FROM listing_rows own JOIN surroundings USING (listing_id) JOIN listing_rows other ON other.listing_id = site_id
    WHERE distance_m <= 15 AND own.room_type = other.room_type AND own.accommodates = other.accommodates
      AND own.bedrooms = other.bedrooms AND own.price = other.price
),
reach AS (FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a)
SELECT a AS listing_id, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY a HAVING count(*) > 1
