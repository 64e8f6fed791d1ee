SELECT code AS postal_code, count(*) AS row_count, sum(income) AS total_income, avg(income) AS avg_income
FROM line_documents GROUP BY code
