-- The headline figures of every saved filter.
WITH matches AS (
-- include: trips_per_filter
),
figures AS (
    SELECT
        filter_id,
        count(*) AS trips,
        avg(trip_miles) AS avg_trip_miles,
        avg(trip_duration_minutes) AS avg_duration_min,
        avg(driver_pay) AS avg_driver_pay,
        avg(tips) AS avg_tip,
        sum(coalesce(driver_pay, 0))::DECIMAL(20, 2) AS total_driver_pay,
        sum(coalesce(tips, 0))::DECIMAL(20, 2) AS total_tips,
        count(*) FILTER (tips > 0) / nullif(count(*), 0) AS tip_rate,
        avg(driver_pay / trip_miles) FILTER (trip_miles <> 0) AS avg_pay_per_mile
    FROM matches
    GROUP BY filter_id
)
SELECT filter_id, coalesce(trips, 0) AS trips, figures.* EXCLUDE (filter_id, trips)
FROM report_filters
LEFT JOIN figures USING (filter_id)
