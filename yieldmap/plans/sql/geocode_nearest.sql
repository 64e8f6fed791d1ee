SELECT listing_id, nearest AS postcode, distance_m FROM listings LEFT JOIN nearest_addresses USING (listing_id)
