-- The rows of the batches that have a key which the fact table lacks.
WITH
-- include: checked_batches
SELECT * FROM staged_trips
WHERE load_batch_id IN (SELECT load_batch_id FROM staged WHERE NOT known)
