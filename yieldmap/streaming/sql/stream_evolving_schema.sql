WITH first_runs AS (
    SELECT payload, max(CASE kind WHEN 'string' THEN 1 WHEN 'long' THEN 2 ELSE 3 END) AS first_run
    FROM payload_leaves GROUP BY payload
),
fields AS (
    SELECT run_no, field_path,
           CASE list_sort(list(DISTINCT kind))
               WHEN ['long'] THEN 'long' WHEN ['double'] THEN 'double' WHEN ['double', 'long'] THEN 'double'
               WHEN ['boolean'] THEN 'boolean' ELSE 'string'
           END AS field_type,
           count(*) AS leaf_count, count(DISTINCT leaf) AS texts, count(DISTINCT try_cast(leaf AS DOUBLE)) AS numbers,
           sum(try_cast(leaf AS DOUBLE)) AS total
    FROM rental_topic JOIN payload_leaves ON encode(payload) = msg_value JOIN first_runs USING (payload)
    JOIN (VALUES (1), (2), (3)) AS runs(run_no) ON run_no >= first_run
    GROUP BY run_no, field_path
)
SELECT run_no, field_path, field_type, leaf_count, if(field_type = 'double', numbers, texts) AS distinct_count,
       if(field_type IN ('long', 'double'), total, NULL) AS number_sum
FROM fields
