SELECT postal_code, avg_rental_income, avg_listing_income,
       if(avg_listing_income > 0, avg_rental_income / avg_listing_income, NULL) AS nights_per_month
FROM stated_comparison WHERE rental_count > 0 AND listing_count > 0
