WITH RECURSIVE high AS (
    SELECT postal_code, avg_listing_income AS avg_income FROM stated_comparison
    WHERE avg_listing_income > (SELECT avg(income) FROM stated_incomes WHERE market = 'listing')
),
links AS (SELECT postcode_a, postcode_b FROM postcode_borders SEMI JOIN high ON postcode_b = postal_code),
reach AS (
    SELECT postal_code, postal_code AS member FROM high
    UNION
    SELECT postal_code, postcode_b FROM reach JOIN links ON member = postcode_a
)
SELECT postal_code, avg_income, min(member) AS zone_id, count(*) AS zone_size
FROM high JOIN reach USING (postal_code) GROUP BY ALL
