-- The figures of each zone as pickup and as dropoff.
SELECT
    location_id,
    zone_role,
    count(*) AS trips,
    avg(trip_miles) AS avg_trip_miles,
    avg(trip_duration_minutes) AS avg_duration_min,
    avg(driver_pay) AS avg_driver_pay,
    avg(tips) AS avg_tip,
    count(*) FILTER (tips > 0) / nullif(count(*), 0) AS tip_rate
FROM (
    SELECT *, pu_location_id AS location_id, 'pickup' AS zone_role FROM fact_trips
    UNION ALL SELECT *, do_location_id, 'dropoff' FROM fact_trips
)
GROUP BY ALL
