-- The rows with a plausible distance and duration.
WITH
-- include: checked_deliveries
SELECT
    hvfhs_license_num, pickup_datetime, dropoff_datetime,
    pu_location_id::INTEGER AS pu_location_id, do_location_id::INTEGER AS do_location_id,
    trip_miles, tips, driver_pay
FROM parsed
WHERE source = 'raw_trips'
    AND trip_miles > 0 AND trip_miles <= 200
    AND trip_duration_minutes > 0 AND trip_duration_minutes <= 1440
