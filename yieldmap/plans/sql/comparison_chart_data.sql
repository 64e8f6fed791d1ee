WITH places AS (
    SELECT *, row_number() OVER (
        PARTITION BY panel
        ORDER BY if(panel = 'rental', avg_rental_income, avg_listing_income) DESC NULLS LAST, postal_code
    )::INT AS rank_no
    FROM published_comparison, unnest(['rental', 'listing']) AS p(panel)
)
SELECT panel, rank_no, unnest(['rental', 'listing']) AS series, postal_code,
       unnest([avg_rental_income, avg_listing_income]) AS income
FROM places WHERE rank_no <= 20
