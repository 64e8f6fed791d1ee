SELECT room_type, count(*) AS listing_count, count(*) FILTER (bedrooms <> 1) AS not_one,
       count(*) - count(bedrooms) AS unknown_bedrooms, count(*) FILTER (is_kept) AS kept,
       count(*) FILTER (is_kept AND bedrooms <> 1) AS not_one_after
FROM listing_rows GROUP BY room_type
