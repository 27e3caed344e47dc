-- Common table expressions for the other files: every delivered row parsed and checked, the valid
-- rows, each source's distinct trips, and those trips as the fact table stores them.
text_delivery AS (
    SELECT
        hvfhs_license_num,
        try_cast(regexp_extract(
            COLUMNS('datetime'), '^ *(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?) *$', 1
        ) AS TIMESTAMP),
        try_cast(regexp_extract(COLUMNS('LocationID'), '^ *([+-]?\d+) *$', 1) AS BIGINT),
        try_cast(regexp_extract(
            COLUMNS('miles|tips|pay'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
        ) AS DOUBLE)
    FROM raw_trips_text
),
delivered AS (
    SELECT 'raw_trips' AS source, * FROM raw_trips
    UNION ALL BY NAME SELECT 'raw_trips_resent' AS source, * FROM raw_trips_resent
    UNION ALL BY NAME SELECT 'raw_trips_text' AS source, * FROM text_delivery
    UNION ALL BY NAME SELECT 'raw_trips_bare' AS source, * FROM raw_trips_bare
    UNION ALL BY NAME SELECT 'raw_trips_faulty' AS source, * FROM raw_trips_faulty
),
parsed AS (
    SELECT
        source, hvfhs_license_num, pickup_datetime, dropoff_datetime,
        PULocationID AS pu_location_id,
        DOLocationID AS do_location_id,
        if(isnan(trip_miles), NULL, trip_miles) AS trip_miles,
        if(isnan(tips), NULL, tips) AS tips,
        if(isnan(driver_pay), NULL, driver_pay) AS driver_pay,
        (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 / 60
            AS trip_duration_minutes,
        pickup_datetime::DATE AS pickup_date,
        hour(pickup_datetime)::SMALLINT AS pickup_hour
    FROM delivered
),
checked AS (
    SELECT
        *,
        CASE
            WHEN hvfhs_license_num IS NULL OR pickup_datetime IS NULL OR dropoff_datetime IS NULL
                OR pu_location_id IS NULL OR do_location_id IS NULL OR trip_miles IS NULL
                THEN 'missing_field'
            WHEN trip_miles <= 0 OR trip_miles > 200 THEN 'miles'
            WHEN trip_duration_minutes <= 0 OR trip_duration_minutes > 1440 THEN 'duration'
            WHEN tips < 0 OR driver_pay < 0 THEN 'negative_amount'
        END AS broken_rule,
        length(hvfhs_license_num) > 10 AS license_length,
        least(pu_location_id, do_location_id) < -32768
            OR greatest(pu_location_id, do_location_id) > 32767 AS zone_range,
        greatest(tips, driver_pay, 0) * 100 >= 9999999999.5 AS amount_overflow
    FROM parsed
),
kept AS (
    SELECT * EXCLUDE (broken_rule, license_length, zone_range, amount_overflow)
    FROM checked
    WHERE broken_rule IS NULL
),
trips AS (SELECT DISTINCT * FROM kept),
-- A trip belongs to the first source that has it, in the order in which the sources are loaded.
first_seen AS (
    SELECT
        arg_min(source, list_position(
            ['raw_trips', 'raw_trips_resent', 'raw_trips_text', 'raw_trips_bare'], source
        )) AS source,
        * EXCLUDE (source)
    FROM trips
    WHERE source <> 'raw_trips_faulty'
    GROUP BY ALL
),
stored AS (
    SELECT * REPLACE (
        pu_location_id::SMALLINT AS pu_location_id,
        do_location_id::SMALLINT AS do_location_id,
        (round_even(trip_miles * 100, 0) / 100)::DECIMAL(8, 2) AS trip_miles,
        (round_even(tips * 100, 0) / 100)::DECIMAL(10, 2) AS tips,
        (round_even(driver_pay * 100, 0) / 100)::DECIMAL(10, 2) AS driver_pay,
        (round_even(trip_duration_minutes * 100, 0) / 100)::DECIMAL(10, 2) AS trip_duration_minutes
    )
    FROM (
        SELECT 'alone' AS loaded, * FROM trips WHERE source <> 'raw_trips_faulty'
        UNION ALL SELECT 'in order' AS loaded, * FROM first_seen
    )
)
