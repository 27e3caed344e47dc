-- The hours of the day, ranked by demand.
WITH selected AS (SELECT * FROM fact_trips),
-- include: trip_figures
SELECT rank, pickup_hour, trips FROM figures WHERE grain = 'hour'
