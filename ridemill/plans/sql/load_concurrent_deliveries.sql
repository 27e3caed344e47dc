-- Daily totals of two deliveries loaded one after the other.
WITH
-- include: checked_deliveries
SELECT
    pickup_date,
    count(*) AS trips,
    sum(coalesce(trip_miles, 0))::DECIMAL(20, 2) AS total_miles,
    sum(coalesce(tips, 0))::DECIMAL(20, 2) AS total_tips,
    sum(coalesce(driver_pay, 0))::DECIMAL(20, 2) AS total_driver_pay
FROM stored
WHERE loaded = 'in order' AND source IN ('raw_trips', 'raw_trips_resent')
GROUP BY pickup_date
