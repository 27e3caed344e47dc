-- The stored trips of two deliveries with the time of their first load, apart from their keys.
WITH
-- include: checked_deliveries
SELECT
    * EXCLUDE (loaded, source),
    if(source = 'raw_trips', TIMESTAMP '2026-02-01 06:00:00', TIMESTAMP '2026-02-08 06:00:00')
        AS ingested_at
FROM stored
WHERE loaded = 'in order' AND source IN ('raw_trips', 'raw_trips_resent')
