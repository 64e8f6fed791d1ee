WITH incomes AS (
    SELECT code, income, avg(income) OVER (PARTITION BY sector) AS sector_mean
    FROM stated_incomes WHERE market = 'listing' AND income IS NOT NULL
)
SELECT code AS postal_code, count(*) AS income_count, avg(income) AS avg_income, min(sector_mean) AS sector_avg,
       (income_count * avg_income + 10 * sector_avg) / (income_count + 10) AS shrunk_income
FROM incomes GROUP BY code
