-- The id that each state has saved, or null if the state is unreadable.
WITH tokens AS (
    SELECT run_id, arg_max(field.value::VARCHAR, field.id) AS token
    FROM replay_states, json_each(if(json_valid(state_json), state_json, NULL)) AS field
    WHERE field.key = 'last_trip_id'
    GROUP BY run_id
)
SELECT run_id, if(regexp_full_match(token, '-?\d+'), try_cast(token AS BIGINT), NULL) AS saved
FROM replay_states LEFT JOIN tokens USING (run_id)
