-- The rows that have every required field.
WITH
-- include: checked_deliveries
SELECT
    hvfhs_license_num, pickup_datetime, dropoff_datetime,
    pu_location_id::INTEGER AS pu_location_id, do_location_id::INTEGER AS do_location_id,
    trip_miles, tips, driver_pay
FROM checked
WHERE source = 'raw_trips' AND broken_rule IS DISTINCT FROM 'missing_field'
