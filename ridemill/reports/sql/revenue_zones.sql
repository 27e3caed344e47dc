-- The fifteen busiest pickup zones, ranked by pay.
WITH selected AS (SELECT * FROM fact_trips),
-- include: trip_figures
SELECT
    row_number() OVER (ORDER BY total_driver_pay DESC, pu_location_id)::INTEGER AS rank,
    pu_location_id, trips, total_driver_pay, avg_driver_pay
FROM figures
WHERE grain = 'zone' AND figures.rank <= 15
