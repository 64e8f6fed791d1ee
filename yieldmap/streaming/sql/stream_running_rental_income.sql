SELECT code AS postal_code, count(*) AS document_count, avg(income) AS avg_income
FROM topic_records WHERE status = 'ok' GROUP BY code
