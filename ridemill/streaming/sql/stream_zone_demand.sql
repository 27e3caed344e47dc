-- Distinct trips by pickup zone and clock hour.
WITH
-- include: checked_deliveries
SELECT
    pu_location_id::INTEGER AS pu_location_id,
    date_trunc('hour', pickup_datetime) AS hour_start,
    count(*) AS trips,
    count(*) FILTER (tips > 0) AS tipped_trips
FROM trips
WHERE source = 'raw_trips'
GROUP BY ALL
