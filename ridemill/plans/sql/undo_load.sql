-- Per date, what the loads of 2025-12-13 brought and what remains without them.
SELECT
    pickup_date,
    count(*) FILTER (undone) AS trips_removed,
    count(*) FILTER (NOT undone) AS trips_left,
    coalesce(sum(driver_pay) FILTER (undone), 0)::DECIMAL(20, 2) AS driver_pay_removed,
    coalesce(sum(driver_pay) FILTER (NOT undone), 0)::DECIMAL(20, 2) AS driver_pay_left,
    max(ingested_at) FILTER (NOT undone) AS latest_ingested_at
FROM (SELECT *, ingested_at::DATE = DATE '2025-12-13' AS undone FROM fact_trips)
GROUP BY pickup_date
