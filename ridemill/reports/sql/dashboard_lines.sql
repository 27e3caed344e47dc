-- The end of a query that has defined `selected`: one line for each row of the seven reports.
latest AS (
-- include: latest_trips
),
-- include: trip_figures
SELECT 'kpis' AS report, 'all' AS item, trips, avg_driver_pay FROM figures WHERE grain = 'all'
UNION ALL
SELECT 'quality_flags', 'all', trips, NULL FROM figures WHERE grain = 'all'
UNION ALL
SELECT 'daily_metrics', pickup_date::TEXT, trips, avg_driver_pay FROM figures WHERE grain = 'date'
UNION ALL
SELECT 'hourly_metrics', pickup_hour::TEXT, trips, avg_driver_pay FROM figures WHERE grain = 'hour'
UNION ALL
SELECT 'top_pickup_zones', pu_location_id::TEXT, trips, avg_driver_pay
FROM figures WHERE grain = 'zone' AND rank <= 15
UNION ALL
SELECT 'top_routes', pu_location_id || '>' || do_location_id, trips, avg_driver_pay
FROM figures WHERE grain = 'route' AND rank <= 20
UNION ALL
SELECT 'latest_trips', trip_key::TEXT, NULL, NULL FROM latest
