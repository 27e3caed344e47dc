-- The unrounded values that are keyed, apart from the key itself.
WITH
-- include: checked_deliveries
SELECT
    hvfhs_license_num, pickup_datetime, dropoff_datetime,
    pu_location_id::INTEGER AS pu_location_id, do_location_id::INTEGER AS do_location_id,
    trip_miles, tips, driver_pay
FROM kept
WHERE source = 'raw_trips'
