SELECT postal_code, avg_rental_income, avg_listing_income
FROM stated_comparison a
WHERE avg_rental_income IS NOT NULL AND avg_listing_income IS NOT NULL AND NOT EXISTS (
    FROM stated_comparison b
    WHERE b.avg_rental_income >= a.avg_rental_income AND b.avg_listing_income >= a.avg_listing_income
      AND (b.avg_rental_income > a.avg_rental_income OR b.avg_listing_income > a.avg_listing_income)
)
