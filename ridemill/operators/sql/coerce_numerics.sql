-- The parsed zones and measures of the all-text delivery.
WITH
-- include: checked_deliveries
SELECT pu_location_id, do_location_id, trip_miles, tips, driver_pay
FROM parsed
WHERE source = 'raw_trips_text'
