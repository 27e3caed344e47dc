-- Each date's trips from the first delivery and from the second.
WITH
-- include: checked_deliveries
SELECT
    pickup_date,
    count(*) FILTER (source = 'raw_trips') AS trips_before,
    count(*) FILTER (source = 'raw_trips_resent') AS trips_added,
    sum(coalesce(driver_pay, 0))::DECIMAL(20, 2) AS total_driver_pay
FROM stored
WHERE loaded = 'in order' AND source IN ('raw_trips', 'raw_trips_resent')
GROUP BY pickup_date
