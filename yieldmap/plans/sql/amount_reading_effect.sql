SELECT code AS postal_code, count(*) AS row_count, avg(income) AS avg_income,
       count(additional_no + registration_no) AS complete_count,
       avg(coalesce(rent_no, 0) + additional_no + registration_no) AS avg_complete_income,
       avg(whole_income) AS avg_whole_income
FROM whole_amounts WHERE is_full GROUP BY code
