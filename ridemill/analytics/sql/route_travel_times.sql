-- Every route's means, median and 90th percentile.
SELECT
    pu_location_id,
    do_location_id,
    count(*) AS trips,
    avg(trip_miles) AS avg_trip_miles,
    avg(trip_duration_minutes) AS avg_duration_min,
    list_sort(list(trip_duration_minutes))[(count(*) + 1) // 2] AS median_minutes,
    list_sort(list(trip_duration_minutes))[(9 * count(*) + 9) // 10] AS p90_minutes
FROM fact_trips
GROUP BY ALL
