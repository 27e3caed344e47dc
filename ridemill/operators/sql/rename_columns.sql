-- The eight trip columns under their stored names.
SELECT
    hvfhs_license_num, pickup_datetime, dropoff_datetime,
    PULocationID AS pu_location_id, DOLocationID AS do_location_id,
    trip_miles, tips, driver_pay
FROM raw_trips
