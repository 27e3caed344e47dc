-- The eight trip columns as delivered.
SELECT
    hvfhs_license_num, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
    trip_miles, tips, driver_pay
FROM raw_trips
