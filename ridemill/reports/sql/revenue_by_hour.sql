-- Mean pay and tip by hour of the day.
WITH selected AS (SELECT * FROM fact_trips),
-- include: trip_figures
SELECT pickup_hour, avg_driver_pay, avg_tip FROM figures WHERE grain = 'hour'
