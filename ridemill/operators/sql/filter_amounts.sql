-- The rows without a negative amount.
WITH
-- include: checked_deliveries
SELECT
    hvfhs_license_num, pickup_datetime, dropoff_datetime,
    pu_location_id::INTEGER AS pu_location_id, do_location_id::INTEGER AS do_location_id,
    trip_miles, tips, driver_pay
FROM parsed
WHERE source = 'raw_trips' AND least(tips, driver_pay, 0) = 0
