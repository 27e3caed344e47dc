-- The number of stored trips.
SELECT count(*) AS fact_rows FROM fact_trips
