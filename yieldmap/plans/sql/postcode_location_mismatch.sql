SELECT listing_id, code AS stated, located, sector = left(located, 4) AS same_sector
FROM repaired_listings
WHERE NOT is_delivered AND is_full AND NOT list_contains(candidates, code)
