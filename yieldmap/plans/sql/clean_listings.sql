SELECT listing_id, coalesce(repaired, upper(regexp_replace(nearest, '[^0-9A-Za-z]', '', 'g'))) AS zipcode,
       room_type, accommodates, bedrooms, price, review_scores_value
FROM repaired_listings LEFT JOIN nearest_addresses USING (listing_id)
WHERE is_kept AND NOT is_delivered
