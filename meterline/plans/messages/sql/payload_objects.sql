-- Every message with its payload, which is null unless it is strictly one JSON object.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS body,
           regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g') AS outside_strings
    FROM trip_messages
)
SELECT * EXCLUDE (body, outside_strings),
       if(json_valid(body) AND regexp_matches(body, '^\s*\{')
           AND NOT regexp_matches(outside_strings, '[Ii]|nan|,\s*[}\]]'),
          body, NULL) AS payload
FROM texts
