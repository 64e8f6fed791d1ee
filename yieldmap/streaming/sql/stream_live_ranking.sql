WITH r AS (SELECT code AS postal_code, avg(income) AS avg_rental_income FROM topic_records WHERE is_full GROUP BY code),
l AS (SELECT postal_code, avg_listing_income FROM stated_comparison WHERE listing_count > 0)
SELECT row_number() OVER (ORDER BY avg_rental_income DESC, postal_code)::INT AS rank_no, *
FROM r JOIN l USING (postal_code)
QUALIFY rank_no <= 20
