-- Common table expressions for the other files: each staged row marked as invalid or known, and
-- each batch.
staged AS (
    SELECT
        *,
        trip_key IS NULL OR hvfhs_license_num IS NULL OR pickup_datetime IS NULL
            OR dropoff_datetime IS NULL OR pu_location_id IS NULL OR do_location_id IS NULL
            OR trip_miles IS NULL OR trip_duration_minutes IS NULL OR pickup_date IS NULL
            OR pickup_hour IS NULL AS invalid,
        coalesce(trip_key IN (SELECT trip_key FROM fact_trips), false) AS known
    FROM staged_trips
),
batches AS (
    SELECT
        load_batch_id,
        min(loaded_at) AS loaded_at,
        count(*) AS staged_rows,
        count(*) FILTER (invalid) AS invalid_rows,
        invalid_rows = 0 AS mergeable,
        count(DISTINCT trip_key) AS distinct_keys,
        count(DISTINCT trip_key) FILTER (known) AS known_keys,
        distinct_keys - known_keys AS new_keys
    FROM staged
    GROUP BY load_batch_id
),
-- The rows of sound batches that have a new key, numbered by the age of their batch and by value.
candidates AS (
    SELECT
        staged.*,
        batch_no,
        row_number() OVER (
            ORDER BY hvfhs_license_num, pickup_datetime, dropoff_datetime, pu_location_id,
                do_location_id, trip_miles, tips NULLS FIRST, driver_pay NULLS FIRST,
                trip_duration_minutes, pickup_date, pickup_hour
        ) AS value_no
    FROM staged
    JOIN (
        SELECT load_batch_id, row_number() OVER (ORDER BY loaded_at, load_batch_id) AS batch_no
        FROM batches
        WHERE mergeable
    ) USING (load_batch_id)
    WHERE NOT known
)
