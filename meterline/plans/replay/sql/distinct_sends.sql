-- Each send once, with its trip id if its key is one.
SELECT DISTINCT *, error_text IS NULL AS is_confirmed,
       if(regexp_full_match(msg_key::VARCHAR, '[0-9]{1,18}'), try_cast(msg_key::VARCHAR AS BIGINT),
           NULL) AS trip_id
FROM delivery_reports
