-- Missing values, variety and range of each trip column.
WITH names AS (
    SELECT
        ['hvfhs_license_num'] AS labels,
        ['pickup_datetime', 'dropoff_datetime'] AS moments,
        ['PULocationID', 'DOLocationID', 'trip_miles', 'tips', 'driver_pay'] AS amounts
),
cells AS (
    SELECT unnest((SELECT labels FROM names)) AS column_name, hvfhs_license_num AS label
    FROM raw_trips
    UNION ALL BY NAME
    SELECT
        unnest((SELECT moments FROM names)) AS column_name,
        unnest([pickup_datetime, dropoff_datetime]) AS moment
    FROM raw_trips
    UNION ALL BY NAME
    SELECT
        unnest((SELECT amounts FROM names)) AS column_name,
        unnest([PULocationID, DOLocationID, trip_miles, tips, driver_pay]) AS delivered,
        if(isnan(delivered), NULL, delivered) AS amount
    FROM raw_trips
)
SELECT
    column_name,
    count(cells.column_name) AS row_count,
    row_count - count(label) - count(moment) - count(amount) AS missing_count,
    count(DISTINCT label) + count(DISTINCT moment) + count(DISTINCT amount) AS distinct_count,
    min(amount) FILTER (isfinite(amount)) AS min_number,
    max(amount) FILTER (isfinite(amount)) AS max_number,
    min(moment) AS min_time,
    max(moment) AS max_time,
    max(length(label))::INTEGER AS max_length
FROM (SELECT unnest(labels || moments || amounts) AS column_name FROM names)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
