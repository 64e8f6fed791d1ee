WITH versions AS (
    SELECT rental_id, postal_code, rent, crawled_at, false AS is_line, crawl_id AS arrival FROM rental_rows
    UNION ALL
    SELECT rental_id, postal_code, rent, crawled_at, true, line_id FROM line_documents
)
SELECT rental_id, postal_code, rent, crawled_at,
       CASE WHEN bool_and(is_line) OVER (PARTITION BY rental_id) THEN 'inserted' WHEN is_line THEN 'updated' ELSE 'kept' END
           AS origin
FROM versions WHERE rental_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY crawled_at DESC NULLS LAST, is_line DESC, arrival DESC) = 1
