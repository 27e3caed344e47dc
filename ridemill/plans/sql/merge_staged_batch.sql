-- The fact table with the new keys of the oldest sound batch.
WITH
-- include: checked_batches
SELECT * FROM fact_trips
UNION ALL
SELECT
    * EXCLUDE (load_batch_id, loaded_at, invalid, known, batch_no, value_no),
    TIMESTAMP '2026-01-10 06:00:00' AS ingested_at
FROM candidates
WHERE batch_no = 1
QUALIFY row_number() OVER (PARTITION BY trip_key ORDER BY value_no) = 1
