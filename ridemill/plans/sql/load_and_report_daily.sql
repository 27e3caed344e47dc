-- The daily trend of a delivery's stored trips.
WITH
-- include: checked_deliveries
SELECT
    pickup_date,
    count(*) AS trips,
    avg(trip_duration_minutes) AS avg_duration_min,
    avg(driver_pay) AS avg_driver_pay,
    avg(tips) AS avg_tip
FROM stored
WHERE loaded = 'alone' AND source = 'raw_trips'
GROUP BY pickup_date
