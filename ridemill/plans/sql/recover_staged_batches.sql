-- What merging the sound batches, oldest first, makes of each batch.
WITH
-- include: checked_batches
, winners AS (SELECT arg_min(load_batch_id, batch_no) AS winner FROM candidates GROUP BY trip_key)
SELECT
    load_batch_id,
    if(mergeable, 'MERGED', 'REFUSED') AS status,
    staged_rows,
    (SELECT count(*) FROM winners WHERE winner = load_batch_id) AS rows_inserted,
    if(mergeable, 0, staged_rows) AS rows_left
FROM batches
