SELECT own.listing_id, count(*) - 1 AS rival_count,
       count(*) FILTER (site_id <> own.listing_id AND rival.room_type = own.room_type) AS same_type_count,
       avg(rival.price) FILTER (site_id <> own.listing_id) AS avg_rival_price
FROM listing_rows own JOIN surroundings USING (listing_id) JOIN listing_rows rival ON rival.listing_id = site_id
WHERE distance_m <= 100
GROUP BY own.listing_id
