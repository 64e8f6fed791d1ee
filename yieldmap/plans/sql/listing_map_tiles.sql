SELECT zoom, floor(2 ** zoom * (longitude + 180) / 360)::INT AS tile_x,
       floor(2 ** zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2)::INT AS tile_y,
       count(*) AS listing_count, count(*) FILTER (room_type = 'Entire home/apt') AS entire_count, avg(price) AS avg_price
FROM listing_rows, unnest([12, 14, 16]) AS z(zoom)
WHERE abs(latitude) <= 85 AND longitude >= -180 AND longitude < 180
GROUP BY ALL
