-- The mean tip by hour of the day.
WITH selected AS (SELECT * FROM fact_trips),
-- include: trip_figures
SELECT pickup_hour, avg_tip AS avg_tips FROM figures WHERE grain = 'hour'
