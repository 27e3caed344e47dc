-- The second delivery's trips as resent, corrected or new.
WITH
-- include: checked_deliveries
, compared AS (
    SELECT
        * EXCLUDE (source),
        bool_or(source = 'raw_trips') AS sent_before,
        bool_or(source = 'raw_trips_resent') AS sent_now
    FROM trips
    GROUP BY ALL
)
SELECT
    hvfhs_license_num, pickup_datetime, dropoff_datetime,
    pu_location_id::INTEGER AS pu_location_id, do_location_id::INTEGER AS do_location_id,
    trip_miles, tips, driver_pay,
    CASE
        WHEN sent_before THEN 'resent'
        WHEN bool_or(sent_before) OVER ride THEN 'corrected'
        ELSE 'new'
    END AS change_type
FROM compared
WHERE sent_before OR sent_now
WINDOW ride AS (
    PARTITION BY hvfhs_license_num, pickup_datetime, dropoff_datetime,
        compared.pu_location_id, compared.do_location_id
)
QUALIFY sent_now
