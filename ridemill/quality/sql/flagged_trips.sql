-- The very long, very far or highly paid trips.
SELECT
    trip_key, hvfhs_license_num, pickup_datetime, trip_miles, trip_duration_minutes, driver_pay,
    trip_duration_minutes > 90 AS over_90min,
    trip_miles > 30 AS over_30mi,
    driver_pay > 80 IS TRUE AS high_pay,
    tips IS NULL OR tips = 0 AS zero_tip
FROM fact_trips
WHERE over_90min OR over_30mi OR high_pay
