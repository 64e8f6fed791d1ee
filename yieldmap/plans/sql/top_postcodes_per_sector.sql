SELECT market, sector, row_number() OVER (PARTITION BY market, sector ORDER BY avg(income) DESC, code)::INT AS rank_no,
       code AS postal_code, count(*) AS income_count, avg(income) AS avg_income
FROM stated_incomes WHERE income IS NOT NULL
GROUP BY market, sector, code
QUALIFY rank_no <= 3
