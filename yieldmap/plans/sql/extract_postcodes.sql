SELECT listing_id,
       regexp_extract(zipcode, '\b\d{4}\s*[A-Z0-9]+\b') AS loose_match,
       regexp_extract(zipcode, '\b\d{4}\s*[A-Z]{2}\b') AS strict_match,
       upper(regexp_replace(zipcode, '[^0-9A-Za-z]', '', 'g')) AS normalised
FROM listings
