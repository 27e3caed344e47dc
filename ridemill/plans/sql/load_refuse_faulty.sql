-- What a sound and a faulty delivery break, and what each leaves in the fact table.
WITH
-- include: checked_deliveries
, attempts AS (
    SELECT
        source,
        count(pickup_date) AS rows_kept,
        count(*) FILTER (license_length) AS long_licenses,
        count(*) FILTER (zone_range) AS bad_zones,
        count(*) FILTER (amount_overflow) AS bad_amounts,
        if(long_licenses + bad_zones + bad_amounts > 0, 'FAILED', 'LOADED') AS status
    FROM unnest(['raw_trips', 'raw_trips_faulty']) AS sources (source)
    LEFT JOIN (SELECT * FROM checked WHERE broken_rule IS NULL) USING (source)
    GROUP BY source
),
inserted AS (
    SELECT min(source) AS first_source, * EXCLUDE (source)
    FROM trips
    WHERE source IN (SELECT source FROM attempts WHERE status = 'LOADED')
    GROUP BY ALL
)
SELECT
    *,
    (SELECT count(*) FROM inserted WHERE first_source = source) AS rows_inserted,
    (SELECT count(*) FROM inserted WHERE first_source <= source) AS fact_rows
FROM attempts
