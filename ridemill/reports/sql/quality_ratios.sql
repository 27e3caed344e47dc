-- Flagged trips as percentages.
WITH selected AS (SELECT * FROM fact_trips),
-- include: trip_figures
SELECT
    100 * trips_over_90min / trips AS long_duration_pct,
    100 * trips_over_30mi / trips AS long_distance_pct,
    100 * zero_tip_trips / trips AS zero_tip_pct
FROM figures
WHERE grain = 'all' AND trips > 0
