WITH latest AS (
    FROM rental_rows WHERE rental_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY crawled_at DESC NULLS LAST, crawl_id DESC) = 1
)
SELECT code AS postal_code, count(*) AS advert_count, avg(income) AS avg_income, median(income) AS median_income
FROM latest WHERE is_full GROUP BY code
