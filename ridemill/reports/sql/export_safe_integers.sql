-- The range of each integer column, and whether it forces the column to be exported as text.
WITH ranges (column_name, value_count, lowest, highest) AS (
    SELECT 'trip_key', count(trip_key), min(trip_key), max(trip_key) FROM fact_trips
    UNION ALL
    SELECT 'pu_location_id', count(pu_location_id), min(pu_location_id), max(pu_location_id)
    FROM fact_trips
    UNION ALL
    SELECT 'do_location_id', count(do_location_id), min(do_location_id), max(do_location_id)
    FROM fact_trips
    UNION ALL
    SELECT 'pickup_hour', count(pickup_hour), min(pickup_hour), max(pickup_hour) FROM fact_trips
)
SELECT
    column_name,
    if(lowest < -9007199254740991 OR highest > 9007199254740991, 'string', 'integer')
        AS exported_as,
    value_count,
    lowest::TEXT AS min_value,
    highest::TEXT AS max_value
FROM ranges
