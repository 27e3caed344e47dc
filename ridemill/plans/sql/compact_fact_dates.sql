-- Per date, its files before and after compaction and its content, while all files are small.
SELECT
    pickup_date,
    count(DISTINCT ingested_at::DATE) AS files_before,
    if(files_before > 4, 1, files_before) AS files_after,
    files_before > 4 AS compacted,
    count(*) AS trips,
    min(trip_key) AS min_trip_key,
    max(trip_key) AS max_trip_key,
    sum(coalesce(driver_pay, 0))::DECIMAL(20, 2) AS total_driver_pay
FROM fact_trips
GROUP BY pickup_date
