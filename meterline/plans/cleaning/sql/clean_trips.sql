WITH accepted AS (SELECT * FROM $judged_rows WHERE step = 10)
SELECT * FROM $repaired_rows
