-- The counters of two deliveries that arrive one after the other, each as one batch.
WITH
-- include: checked_deliveries
SELECT
    batch_no,
    (SELECT count(*) FROM parsed WHERE source = delivery) AS rows_read,
    (SELECT count(*) FROM kept WHERE source = delivery) AS rows_kept,
    (SELECT count(*) FROM first_seen WHERE source = delivery) AS rows_inserted
FROM (VALUES (1, 'raw_trips'), (2, 'raw_trips_resent')) AS batches (batch_no, delivery)
