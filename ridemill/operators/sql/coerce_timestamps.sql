-- The parsed times of the all-text delivery.
WITH
-- include: checked_deliveries
SELECT pickup_datetime, dropoff_datetime FROM parsed WHERE source = 'raw_trips_text'
