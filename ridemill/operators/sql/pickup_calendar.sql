-- The pickup date and hour of every row.
WITH
-- include: checked_deliveries
SELECT pickup_datetime, pickup_date, pickup_hour FROM parsed WHERE source = 'raw_trips'
