SELECT market, area_level, area_code, count(*) AS income_count, avg(income) AS avg_income
FROM (
    SELECT market, income, unnest(['postcode', 'sector', 'region', 'all']) AS area_level,
           unnest([code, sector, left(code, 2), 'all']) AS area_code
    FROM stated_incomes WHERE income IS NOT NULL
)
GROUP BY ALL
