SELECT topic, msg_partition, msg_offset, msg_key, msg_value, msg_time, time_type FROM rental_topic
