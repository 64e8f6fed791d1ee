SELECT crawl_id, _id[1] AS rental_id FROM rentals
