-- Rides with several stored rows.
SELECT
    hvfhs_license_num, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
    count(*) AS versions,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at,
    (sum(coalesce(tips, 0)) - max(coalesce(tips, 0)))::DECIMAL(20, 2) AS excess_tips,
    (sum(coalesce(driver_pay, 0)) - max(coalesce(driver_pay, 0)))::DECIMAL(20, 2)
        AS excess_driver_pay
FROM fact_trips
GROUP BY ALL
HAVING count(*) > 1
