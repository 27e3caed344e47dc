-- Demand on every calendar date, with its weekly mean and change and the pay so far.
WITH calendar AS (
    SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE
        AS pickup_date
    FROM fact_trips
),
days AS (
    SELECT pickup_date, count(trip_key) AS trips, sum(coalesce(driver_pay, 0)) AS pay
    FROM calendar
    LEFT JOIN fact_trips USING (pickup_date)
    GROUP BY pickup_date
)
SELECT
    pickup_date,
    trips,
    avg(trips) OVER (so_far ROWS 6 PRECEDING) AS trips_7d_avg,
    100 * (trips - lag(trips, 7) OVER so_far) / nullif(lag(trips, 7) OVER so_far, 0)
        AS week_change_pct,
    (sum(pay) OVER so_far)::DECIMAL(20, 2) AS running_driver_pay
FROM days
WINDOW so_far AS (ORDER BY pickup_date)
