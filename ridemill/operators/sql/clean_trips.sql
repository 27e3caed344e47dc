-- The valid rows with rounded measures, apart from their keys.
WITH
-- include: checked_deliveries
SELECT
    hvfhs_license_num, pickup_datetime, dropoff_datetime,
    pu_location_id::INTEGER AS pu_location_id, do_location_id::INTEGER AS do_location_id,
    round_even(COLUMNS('miles|tips|pay|minutes') * 100, 0) / 100,
    pickup_date, pickup_hour
FROM kept
WHERE source = 'raw_trips'
