WITH visits AS (
    SELECT rental_id, crawled_at, arg_max(rent_no, crawl_id) AS rent
    FROM rental_rows WHERE rental_id IS NOT NULL AND crawled_at IS NOT NULL AND rent_no IS NOT NULL
    GROUP BY ALL
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY crawled_at)
              - row_number() OVER (PARTITION BY rental_id, rent ORDER BY crawled_at) AS island
    FROM visits
),
spans AS (SELECT rental_id, rent, min(crawled_at) AS valid_from, count(*) AS visits FROM islands GROUP BY rental_id, rent, island)
SELECT rental_id, valid_from, lead(valid_from) OVER history AS valid_to, rent, lag(rent) OVER history AS previous_rent, visits
FROM spans
WINDOW history AS (PARTITION BY rental_id ORDER BY valid_from)
