WITH cells AS (
    SELECT listing_id, has_point,
           if(has_point, least(floor((longitude + 180) / 360 * 262144), 262143), 0)::BIGINT AS x,
           if(has_point, least(floor((latitude + 90) / 180 * 131072), 131071), 0)::BIGINT AS y
    FROM listing_rows
),
codes AS (
    SELECT *, list_sum([((x >> i & 1) << 2 * i) + ((y >> i & 1) << 2 * i + 1) FOR i IN range(18)])::BIGINT AS bits FROM cells
)
SELECT listing_id,
       if(has_point, array_to_string(['0123456789bcdefghjkmnpqrstuvwxyz'[1 + (bits >> s & 31)] FOR s IN range(30, -1, -5)], ''), NULL)
           AS geohash
FROM codes
