SELECT listing_id,
       CASE WHEN coalesce(zipcode, '') = '' THEN 'missing'
            WHEN regexp_full_match(zipcode, '[0-9]{4}') THEN 'partial'
            WHEN is_full THEN 'full'
            WHEN embedded IS NOT NULL THEN 'embedded'
            ELSE 'junk' END AS postcode_class,
       NOT is_full AND embedded IS NULL AS needs_geocoding
FROM listing_rows
