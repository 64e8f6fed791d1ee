SELECT field_path,
       CASE list_sort(list(DISTINCT kind))
           WHEN ['long'] THEN 'long' WHEN ['double'] THEN 'double' WHEN ['double', 'long'] THEN 'double'
           WHEN ['boolean'] THEN 'boolean' ELSE 'string'
       END AS field_type,
       count(*) AS leaf_count
FROM rental_lines JOIN payload_leaves ON payload = raw_line
GROUP BY field_path
