-- The range of stored pickup dates.
SELECT min(pickup_date) AS min_date, max(pickup_date) AS max_date FROM fact_trips
