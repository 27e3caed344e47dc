-- The twenty busiest routes of every saved filter.
WITH matches AS (
-- include: trips_per_filter
)
SELECT
    filter_id,
    row_number() OVER (
        PARTITION BY filter_id ORDER BY count(*) DESC, pu_location_id, do_location_id
    )::INTEGER AS rank,
    pu_location_id,
    do_location_id,
    count(*) AS trips,
    avg(trip_miles) AS avg_trip_miles,
    avg(trip_duration_minutes) AS avg_duration_min,
    avg(driver_pay) AS avg_driver_pay
FROM matches
GROUP BY filter_id, pu_location_id, do_location_id
QUALIFY rank <= 20
