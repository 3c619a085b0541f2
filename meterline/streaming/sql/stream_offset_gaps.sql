SELECT kafka_partition,
       lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) + 1 AS gap_start,
       kafka_offset - 1 AS gap_end, gap_end - gap_start + 1 AS lost_messages,
       kafka_timestamp AS resumed_at
FROM trip_messages
QUALIFY lost_messages > 0
