-- The content of each date, apart from the number of files that hold it.
SELECT
    pickup_date,
    count(*) AS trips,
    count(DISTINCT (pu_location_id, do_location_id)) AS routes,
    min(trip_key) AS min_trip_key,
    max(trip_key) AS max_trip_key,
    sum(coalesce(driver_pay, 0))::DECIMAL(20, 2) AS total_driver_pay,
    0::BIGINT AS unordered_rows
FROM fact_trips
GROUP BY pickup_date
