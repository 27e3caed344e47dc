-- The size of two deliveries against the size of the fact table.
WITH sizes AS (
    SELECT 'raw_trips' AS source, count(*) AS source_rows FROM raw_trips
    UNION ALL SELECT 'raw_trips_resent', count(*) FROM raw_trips_resent
)
SELECT
    source,
    source_rows,
    fact_rows,
    greatest(source_rows - fact_rows, 0) AS rows_filtered_out,
    if(source_rows = 0, 0, 100 * fact_rows / source_rows) AS load_yield_pct,
    (SELECT max(ingested_at) FROM fact_trips) AS latest_ingested_at
FROM (SELECT *, (SELECT count(*) FROM fact_trips) AS fact_rows FROM sizes)
