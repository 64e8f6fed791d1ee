SELECT topic, msg_partition, msg_offset, decode(msg_key) AS advert_key,
       lag(rent_no) OVER (PARTITION BY topic, msg_partition, msg_key ORDER BY msg_offset) AS old_rent, rent_no AS new_rent
FROM topic_records WHERE msg_key IS NOT NULL AND rent_no IS NOT NULL
QUALIFY old_rent <> new_rent
