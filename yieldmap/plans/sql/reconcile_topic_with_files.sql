WITH f AS (
    SELECT rental_id, rent_no FROM line_documents WHERE rental_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY line_id DESC) = 1
),
t AS (
    SELECT rental_id, rent_no FROM topic_records WHERE rental_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY msg_time DESC, topic DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT coalesce(f.rental_id, t.rental_id) AS rental_id,
       CASE WHEN t.rental_id IS NULL THEN 'files_only' WHEN f.rental_id IS NULL THEN 'topic_only'
            WHEN f.rent_no IS NOT DISTINCT FROM t.rent_no THEN 'same' ELSE 'different' END AS status,
       f.rent_no AS file_rent, t.rent_no AS topic_rent
FROM f FULL JOIN t ON f.rental_id = t.rental_id
