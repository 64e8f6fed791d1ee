SELECT topic, msg_partition, msg_offset, status, rental_id, postal_code, rent, additional_costs_raw,
       registration_cost, deposit, area_sqm, match_capacity, availability, crawled_at
FROM topic_records
