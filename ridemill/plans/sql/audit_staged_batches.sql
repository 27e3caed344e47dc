-- Each staged batch against the fact table's constraints and keys.
WITH
-- include: checked_batches
SELECT * FROM batches
