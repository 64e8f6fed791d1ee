SELECT sector, CASE WHEN area_no < 20 THEN 'small' WHEN area_no < 50 THEN 'medium' ELSE 'large' END AS size_band,
       count(*) AS row_count, quantile_cont(rent_no / area_no, 0.25) AS q1,
       quantile_cont(rent_no / area_no, 0.5) AS median, quantile_cont(rent_no / area_no, 0.75) AS q3
FROM rental_rows WHERE is_full AND rent_no > 0 AND area_no > 0
GROUP BY ALL
