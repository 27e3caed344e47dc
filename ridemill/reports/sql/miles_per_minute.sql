-- The mean speed of trips by hour of the day.
SELECT
    pickup_hour,
    count(*) AS trips,
    avg(trip_miles / nullif(trip_duration_minutes, 0)) AS avg_miles_per_minute
FROM fact_trips
GROUP BY pickup_hour
