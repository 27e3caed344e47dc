-- The valid rows of the faulty delivery that break each constraint.
WITH
-- include: checked_deliveries
SELECT
    count(*) AS rows_kept,
    count(*) FILTER (license_length) AS license_length,
    count(*) FILTER (zone_range) AS zone_range,
    count(*) FILTER (amount_overflow) AS amount_overflow
FROM checked
WHERE source = 'raw_trips_faulty' AND broken_rule IS NULL
