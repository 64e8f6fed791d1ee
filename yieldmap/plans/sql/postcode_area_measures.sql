WITH edges AS (
    SELECT *, min(x1) OVER feature AS x0, min(y1) OVER feature AS y0,
           cos(radians((min(y1) OVER feature + max(y1) OVER feature) / 2)) AS narrowing,
           (x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0) AS crossed
    FROM outline_edges WHERE kind = 'postcode'
    WINDOW feature AS (PARTITION BY outline)
),
rings AS (
    SELECT outline, narrowing, if(ring_no = 1, 1, -1) * abs(sum(crossed)) / 2 AS area,
           sum(sqrt(pow((x2 - x1) * narrowing, 2) + pow(y2 - y1, 2))) AS length,
           x0 + sum((x1 + x2 - 2 * x0) * crossed) / nullif(3 * sum(crossed), 0) AS lon,
           y0 + sum((y1 + y2 - 2 * y0) * crossed) / nullif(3 * sum(crossed), 0) AS lat
    FROM edges GROUP BY outline, polygon_no, ring_no, narrowing, x0, y0
)
SELECT feature_id, postcode,
       coalesce(sum(area * narrowing) * pow(radians(6371008.8), 2), 0) AS area_m2,
       coalesce(sum(length) * radians(6371008.8), 0) AS perimeter_m,
       sum(area * lon) / nullif(sum(area), 0) AS centre_lon, sum(area * lat) / nullif(sum(area), 0) AS centre_lat
FROM postcode_areas LEFT JOIN rings ON outline = feature_id::VARCHAR
GROUP BY feature_id, postcode
