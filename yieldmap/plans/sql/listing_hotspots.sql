WITH RECURSIVE near AS (SELECT listing_id, site_id FROM surroundings WHERE site_id IS NOT NULL AND distance_m <= 25),
cores AS (SELECT listing_id AS core FROM near GROUP BY listing_id HAVING count(*) >= 8),
near_cores AS (SELECT listing_id, core FROM near JOIN cores ON core = site_id),
reach AS (
    SELECT core, min(listing_id) AS member FROM near_cores WHERE listing_id IN (FROM cores) GROUP BY core
    UNION
    SELECT listing_id, member FROM reach JOIN near_cores USING (core) WHERE listing_id IN (FROM cores) AND member < listing_id
),
hotspots AS (SELECT core, min(member) AS hotspot FROM reach GROUP BY core)
SELECT listing_id,
       CASE WHEN bool_or(core = listing_id) THEN 'core' WHEN count(core) > 0 THEN 'border' ELSE 'noise' END AS point_role,
       min(hotspot) AS hotspot_id
FROM listing_rows LEFT JOIN near_cores USING (listing_id) LEFT JOIN hotspots USING (core)
WHERE has_point
GROUP BY listing_id
