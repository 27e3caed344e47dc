-- Daily totals of the filled fact table together with a delivery's distinct trips.
WITH
-- include: checked_deliveries
SELECT
    pickup_date,
    count(*) AS trips,
    sum(coalesce(trip_miles, 0))::DECIMAL(20, 2) AS total_miles,
    sum(coalesce(tips, 0))::DECIMAL(20, 2) AS total_tips,
    sum(coalesce(driver_pay, 0))::DECIMAL(20, 2) AS total_driver_pay
FROM (
    SELECT * FROM fact_trips
    UNION ALL BY NAME SELECT * FROM stored WHERE loaded = 'alone' AND source = 'raw_trips'
)
GROUP BY pickup_date
