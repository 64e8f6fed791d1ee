WITH text_columns AS (
    SELECT 'rentals' AS table_name, column_name FROM (DESCRIBE rentals) WHERE column_type = 'VARCHAR'
    UNION ALL
    SELECT 'listings', column_name FROM (DESCRIBE listings) WHERE column_type = 'VARCHAR'
),
cells AS (
    SELECT 'rentals' AS table_name, * FROM (SELECT * EXCLUDE (crawl_id, _id, crawled_at) FROM rentals)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'listings', * FROM (SELECT * EXCLUDE (listing_id) FROM listings)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counted AS (SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS frequency FROM cells)
SELECT table_name, column_name, count(frequency) AS row_count, count(frequency) - count(cell) AS null_count,
       count(*) FILTER (cell = '') AS empty_count, count(DISTINCT cell) AS distinct_count,
       max(length(cell))::INT AS max_length, first(cell ORDER BY frequency DESC, cell) AS top_value,
       coalesce(max(frequency), 0) AS top_count
FROM text_columns LEFT JOIN counted USING (table_name, column_name) GROUP BY ALL
