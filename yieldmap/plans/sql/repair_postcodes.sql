SELECT listing_id, coalesce(repaired, upper(regexp_replace(nearest, '[^0-9A-Za-z]', '', 'g'))) AS postcode,
       CASE WHEN is_full THEN 'kept' WHEN embedded IS NOT NULL THEN 'extracted' WHEN located IS NOT NULL THEN 'polygon'
            WHEN nearest IS NOT NULL THEN 'nearest' ELSE 'unresolved' END AS method
FROM repaired_listings LEFT JOIN nearest_addresses USING (listing_id)
WHERE NOT is_delivered
