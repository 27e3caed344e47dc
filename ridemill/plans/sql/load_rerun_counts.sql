-- The counters and table sizes after loading the same delivery twice.
WITH
-- include: checked_deliveries
SELECT
    run_no,
    (SELECT count(*) FROM raw_trips) AS rows_read,
    (SELECT count(*) FROM kept WHERE source = 'raw_trips') AS rows_kept,
    (SELECT count(*) FROM trips WHERE source = 'raw_trips' AND run_no = 1) AS rows_inserted,
    (SELECT count(*) FROM trips WHERE source = 'raw_trips') AS fact_rows,
    0::BIGINT AS staged_rows
FROM unnest([1, 2]) AS runs (run_no)
