-- The size and columns of each delivery, apart from its row groups.
WITH sizes AS (
    SELECT 'raw_trips' AS source, count(*) AS row_count FROM raw_trips
    UNION ALL SELECT 'raw_trips_resent', count(*) FROM raw_trips_resent
    UNION ALL SELECT 'raw_trips_text', count(*) FROM raw_trips_text
    UNION ALL SELECT 'raw_trips_bare', count(*) FROM raw_trips_bare
    UNION ALL SELECT 'raw_trips_faulty', count(*) FROM raw_trips_faulty
)
SELECT
    source,
    row_count,
    count(*)::INTEGER AS column_count,
    string_agg(column_name, ',' ORDER BY ordinal_position) AS column_names,
    if(row_count >= 2000000, 'PASS', 'CHECK') AS scale_status
FROM sizes
JOIN information_schema.columns ON table_name = source
GROUP BY source, row_count
