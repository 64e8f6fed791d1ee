SELECT * EXCLUDE (is_delivered, listing_id) FROM all_listings WHERE is_delivered
