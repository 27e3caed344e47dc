-- The silent hours between a licence's active ones.
WITH active AS (
    SELECT DISTINCT hvfhs_license_num, date_trunc('hour', pickup_datetime) AS hour_start
    FROM fact_trips
)
SELECT
    hvfhs_license_num,
    hour_start + INTERVAL 1 HOUR AS gap_start,
    lead(hour_start) OVER (PARTITION BY hvfhs_license_num ORDER BY hour_start) AS gap_end,
    date_diff('hour', gap_start, gap_end) AS missing_hours
FROM active
QUALIFY missing_hours > 0
