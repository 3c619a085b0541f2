SELECT run_id, count(DISTINCT batch_no) AS batches, count(*) AS sent, count(error_text) AS failed,
       min(sent_at) AS started_at, max(reported_at) AS ended_at,
       coalesce(max(saved), 0) AS saved_id,
       count(*) FILTER (is_confirmed AND trip_id > coalesce(saved, 0)) AS unsaved
FROM $distinct_sends LEFT JOIN $saved_ids USING (run_id)
GROUP BY run_id
