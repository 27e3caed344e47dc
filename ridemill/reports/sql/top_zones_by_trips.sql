-- The ten busiest pickup zones.
WITH selected AS (SELECT * FROM fact_trips),
-- include: trip_figures
SELECT rank, pu_location_id, trips FROM figures WHERE grain = 'zone' AND rank <= 10
