SELECT rental_id, postal_code, rent, additional_costs_raw, registration_cost, deposit, area_sqm,
       match_capacity, availability, description, crawled_at
FROM line_documents
