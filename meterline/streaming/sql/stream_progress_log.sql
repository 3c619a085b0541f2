-- For a topic small enough to be read in one batch.
SELECT count(*) AS input_rows, count(*) - count(reason) AS written_rows,
       count(reason) AS dropped_rows,
       least(count(*), 1) AS batches
FROM $gated_messages
