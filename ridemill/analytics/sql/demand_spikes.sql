-- The fifty zone-days that most exceed the mean of the four same weekdays before.
WITH days AS (SELECT pu_location_id, pickup_date, count(*) AS trips FROM fact_trips GROUP BY ALL),
compared AS (
    SELECT days.*, coalesce(sum(earlier.trips), 0) / 4 AS usual_trips
    FROM days
    LEFT JOIN days AS earlier
        ON earlier.pu_location_id = days.pu_location_id
        AND days.pickup_date - earlier.pickup_date IN (7, 14, 21, 28)
    WHERE days.pickup_date >= (SELECT min(pickup_date) + 28 FROM fact_trips)
    GROUP BY ALL
)
SELECT
    row_number() OVER (ORDER BY trips - usual_trips DESC, pickup_date, pu_location_id)::INTEGER
        AS rank,
    *,
    trips - usual_trips AS excess_trips
FROM compared
WHERE trips > usual_trips
QUALIFY rank <= 50
