SELECT decode(msg_key) AS advert_key, postal_code, rent, availability, msg_time
FROM topic_records WHERE msg_key IS NOT NULL AND status <> 'malformed'
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY msg_time DESC, topic DESC, msg_partition DESC, msg_offset DESC) = 1
    AND status = 'ok'
