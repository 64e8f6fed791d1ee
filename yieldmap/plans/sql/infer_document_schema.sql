WITH kinds AS (
    SELECT key AS field_name,
           list(DISTINCT CASE WHEN type LIKE '%INT' THEN if(try_cast(value AS BIGINT) IS NULL, 'DOUBLE', 'LONG') ELSE type END)
               FILTER (type <> 'NULL') AS seen
    FROM (SELECT payload FROM line_documents), json_each(payload)
    GROUP BY key
)
SELECT field_name,
       CASE list_sort(seen)
           WHEN ['LONG'] THEN 'long' WHEN ['DOUBLE'] THEN 'double' WHEN ['DOUBLE', 'LONG'] THEN 'double'
           WHEN ['BOOLEAN'] THEN 'boolean' WHEN ['ARRAY'] THEN 'array' WHEN ['OBJECT'] THEN 'struct'
           ELSE 'string'
       END AS field_type
FROM kinds
