SELECT kafka_partition,
       CASE WHEN msg_key IS NULL THEN 'no_key'
            WHEN NOT regexp_full_match(msg_key::VARCHAR, '[0-9]{1,18}') THEN 'bad_key'
            WHEN trip_id IS NULL THEN 'no_trip_id'
            WHEN try_cast(msg_key::VARCHAR AS BIGINT) != trip_id THEN 'mismatch'
            ELSE 'match' END AS status,
       count(*) AS messages, min(kafka_offset) AS first_offset
FROM trip_messages JOIN $decode_messages USING (kafka_partition, kafka_offset)
GROUP BY ALL
