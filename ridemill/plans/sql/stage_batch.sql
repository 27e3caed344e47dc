-- The valid rows of a delivery as staged, repeats included, apart from their keys.
WITH
-- include: checked_deliveries
SELECT
    hvfhs_license_num, pickup_datetime, dropoff_datetime,
    COLUMNS('location_id')::SMALLINT,
    (round_even(trip_miles * 100, 0) / 100)::DECIMAL(8, 2) AS trip_miles,
    (round_even(COLUMNS('tips|pay|minutes') * 100, 0) / 100)::DECIMAL(10, 2),
    pickup_date, pickup_hour,
    source AS load_batch_id,
    TIMESTAMP '2026-02-01 06:00:00' AS loaded_at
FROM kept
WHERE source = 'raw_trips'
