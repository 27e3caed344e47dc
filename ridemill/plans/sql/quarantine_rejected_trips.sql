-- The rows of two deliveries that break a rule or a constraint, with the first reason.
WITH
-- include: checked_deliveries
SELECT
    source,
    CASE
        WHEN broken_rule IS NOT NULL THEN broken_rule
        WHEN license_length THEN 'license_length'
        WHEN zone_range THEN 'zone_range'
        WHEN amount_overflow THEN 'amount_overflow'
    END AS reason,
    hvfhs_license_num, pickup_datetime, dropoff_datetime,
    pu_location_id::INTEGER AS pu_location_id, do_location_id::INTEGER AS do_location_id,
    trip_miles, tips, driver_pay
FROM checked
WHERE source IN ('raw_trips', 'raw_trips_faulty') AND reason IS NOT NULL
