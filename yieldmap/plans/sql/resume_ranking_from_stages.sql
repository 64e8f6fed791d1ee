WITH r AS (SELECT code AS postal_code, avg(income) AS avg_rental_income FROM rental_rows GROUP BY ALL),
l AS (
    SELECT coalesce(if(is_full, code, embedded), upper(regexp_replace(answer, '[^0-9A-Za-z]', '', 'g'))) AS postal_code,
           avg(income) AS avg_listing_income
    FROM listing_rows LEFT JOIN service_answers USING (latitude_text, longitude_text)
    WHERE is_kept GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY avg_listing_income DESC NULLS LAST, postal_code) AS rank_no, *
FROM r JOIN l USING (postal_code)
