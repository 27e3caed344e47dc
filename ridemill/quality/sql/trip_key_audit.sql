-- Repeats across two deliveries, given that no two of their trips share a key.
WITH
-- include: checked_deliveries
, copies AS (
    SELECT * EXCLUDE (source), count(*) AS copies
    FROM kept
    WHERE source IN ('raw_trips', 'raw_trips_resent')
    GROUP BY ALL
)
SELECT
    coalesce(sum(copies), 0)::BIGINT AS rows_kept,
    count(*) AS distinct_trips,
    count(*) FILTER (copies > 1) AS repeated_trips,
    coalesce(max(copies), 0) AS max_copies,
    count(*) AS distinct_keys,
    0::BIGINT AS trips_lost
FROM copies
