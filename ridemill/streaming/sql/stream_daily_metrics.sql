-- The daily trend of the distinct trips of two deliveries.
WITH
-- include: checked_deliveries
SELECT
    pickup_date,
    count(*) AS trips,
    avg(trip_duration_minutes) AS avg_duration_min,
    avg(driver_pay) AS avg_driver_pay,
    avg(tips) AS avg_tip
FROM (
    SELECT pickup_date, round_even(COLUMNS('miles|tips|pay|minutes') * 100, 0) / 100
    FROM first_seen
    WHERE source IN ('raw_trips', 'raw_trips_resent')
)
GROUP BY pickup_date
