-- Trips more than three spreads outside the quartiles of their route.
WITH routes AS (
    SELECT
        pu_location_id,
        do_location_id,
        list_sort(list(trip_duration_minutes))[(count(*) + 3) // 4] AS q1_minutes,
        list_sort(list(trip_duration_minutes))[(3 * count(*) + 3) // 4] AS q3_minutes
    FROM fact_trips
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT
    trip_key, pu_location_id, do_location_id, trip_duration_minutes, q1_minutes, q3_minutes,
    CASE
        WHEN trip_duration_minutes > q3_minutes + 3 * (q3_minutes - q1_minutes) THEN 'long'
        WHEN trip_duration_minutes < q1_minutes - 3 * (q3_minutes - q1_minutes) THEN 'short'
    END AS direction
FROM fact_trips
JOIN routes USING (pu_location_id, do_location_id)
WHERE direction IS NOT NULL
