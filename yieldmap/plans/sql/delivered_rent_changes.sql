WITH store AS (
    SELECT rental_id, rent_no AS stored_rent
    FROM rental_rows
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY crawled_at DESC NULLS LAST, crawl_id DESC) = 1
)
SELECT line_id, delivered.rental_id, store.rental_id IS NOT NULL AS is_known, rent_no AS rent, stored_rent,
       rent_no - stored_rent AS rent_change
FROM line_documents AS delivered LEFT JOIN store ON store.rental_id = delivered.rental_id
WHERE delivered.rental_id IS NOT NULL
