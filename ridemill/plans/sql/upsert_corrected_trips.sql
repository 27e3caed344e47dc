-- The latest version of each ride among the stored and the new staged rows.
WITH
-- include: checked_batches
SELECT
    hvfhs_license_num, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
    trip_key, trip_miles, tips, driver_pay, version_at
FROM (
    SELECT *, ingested_at AS version_at FROM fact_trips
    UNION ALL BY NAME SELECT *, loaded_at AS version_at FROM staged WHERE NOT invalid AND NOT known
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY hvfhs_license_num, pickup_datetime, dropoff_datetime,
        pu_location_id, do_location_id
    ORDER BY version_at DESC, tips DESC NULLS LAST, driver_pay DESC NULLS LAST,
        trip_miles DESC, trip_key DESC
)
