SELECT listing_id, repaired AS postal_code, income FROM repaired_listings WHERE is_kept AND NOT is_delivered
