WITH monthly AS (
    SELECT rental_id, left(code, 2) AS region, rent_no,
           date_trunc('month', make_timestamp(epoch_us(crawled_at)))::DATE AS month_start
    FROM rental_rows
    WHERE is_full AND rental_id IS NOT NULL AND crawled_at IS NOT NULL AND rent_no BETWEEN 100 AND 10000
    QUALIFY row_number() OVER (PARTITION BY rental_id, month_start ORDER BY crawled_at DESC, crawl_id DESC) = 1
),
growth AS (
    SELECT later.region, later.month_start, count(*) AS advert_count,
           geomean(later.rent_no / earlier.rent_no) AS growth_factor
    FROM monthly later JOIN monthly earlier
      ON later.rental_id = earlier.rental_id AND later.month_start = earlier.month_start + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *, 100 * product(growth_factor) OVER (PARTITION BY region ORDER BY month_start) AS rent_index FROM growth
