-- A rebuild of the daily summary from the stored and the new staged trips.
WITH
-- include: checked_batches
, all_trips AS (
    SELECT *, false AS added FROM fact_trips
    UNION ALL BY NAME
    SELECT *, true AS added FROM candidates
    QUALIFY row_number() OVER (PARTITION BY trip_key ORDER BY loaded_at, value_no) = 1
)
SELECT
    pickup_date, hvfhs_license_num,
    count(*) AS trips,
    count(*) FILTER (added) AS added_trips,
    sum(coalesce(trip_miles, 0))::DECIMAL(20, 2) AS total_miles,
    sum(coalesce(trip_duration_minutes, 0))::DECIMAL(20, 2) AS total_minutes,
    sum(coalesce(driver_pay, 0))::DECIMAL(20, 2) AS total_driver_pay,
    sum(coalesce(tips, 0))::DECIMAL(20, 2) AS total_tips
FROM all_trips
GROUP BY ALL
