SELECT run_id, batch_no,
       count(*) FILTER (is_confirmed AND seen) AS confirmed_seen,
       count(*) FILTER (is_confirmed AND NOT seen) AS confirmed_missing,
       count(*) FILTER (NOT is_confirmed AND seen) AS failed_seen,
       count(*) FILTER (NOT is_confirmed AND NOT seen) AS failed_missing
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM trip_messages AS message
        WHERE message.msg_key = send.msg_key
            AND abs(epoch_us(kafka_timestamp) - epoch_us(sent_at)) <= 60000000
    ) AS seen
    FROM $distinct_sends AS send
)
GROUP BY run_id, batch_no
