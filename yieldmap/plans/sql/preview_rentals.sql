SELECT row_number() OVER (ORDER BY crawl_id)::INT AS row_no, crawl_id, postal_code, rent, area_sqm, availability
FROM rentals
QUALIFY row_no <= 20
