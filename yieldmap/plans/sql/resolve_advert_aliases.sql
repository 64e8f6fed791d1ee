WITH RECURSIVE links AS (
    SELECT DISTINCT a, b FROM rentals, unnest(_id) AS x(a), unnest(_id) AS y(b) WHERE a IS NOT NULL AND b IS NOT NULL
),
reach AS (FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a)
SELECT a AS advert_id, min(b) AS home_id, count(*) AS id_count FROM reach GROUP BY a
