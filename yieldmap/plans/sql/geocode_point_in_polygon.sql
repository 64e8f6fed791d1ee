SELECT listing_id, located AS postcode, coalesce(len(candidates), 0)::INT AS candidate_count
FROM repaired_listings WHERE NOT is_delivered
