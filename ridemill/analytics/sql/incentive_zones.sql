-- Zone-hours with more trips and less pay per mile than their hour.
WITH paid AS (SELECT *, driver_pay / nullif(trip_miles, 0) AS per_mile FROM fact_trips),
cells AS (
    SELECT pu_location_id, pickup_hour, count(*) AS trips, avg(per_mile) AS avg_pay_per_mile
    FROM paid
    GROUP BY ALL
),
whole_hours AS (
    SELECT
        pickup_hour,
        count(*) / count(DISTINCT pu_location_id) AS mean_trips,
        avg(per_mile) AS hour_pay_per_mile
    FROM paid
    GROUP BY ALL
)
SELECT cells.*, hour_pay_per_mile
FROM cells
JOIN whole_hours USING (pickup_hour)
WHERE trips > mean_trips AND avg_pay_per_mile < hour_pay_per_mile
