-- The unrounded minutes of every row.
WITH
-- include: checked_deliveries
SELECT pickup_datetime, dropoff_datetime, trip_duration_minutes
FROM parsed
WHERE source = 'raw_trips'
