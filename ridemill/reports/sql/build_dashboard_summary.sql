-- Additive tallies by date, hour and licence.
SELECT
    pickup_date, pickup_hour, hvfhs_license_num,
    count(*) AS trips,
    sum(coalesce(trip_miles, 0))::DECIMAL(20, 2) AS total_miles,
    sum(coalesce(trip_duration_minutes, 0))::DECIMAL(20, 2) AS total_minutes,
    sum(coalesce(driver_pay, 0))::DECIMAL(20, 2) AS total_driver_pay,
    sum(coalesce(tips, 0))::DECIMAL(20, 2) AS total_tips,
    count(driver_pay) AS pay_count,
    count(tips) AS tip_count,
    count(driver_pay) FILTER (trip_miles <> 0) AS pay_per_mile_count,
    coalesce(sum(driver_pay / trip_miles) FILTER (trip_miles <> 0), 0) AS pay_per_mile_sum,
    count(*) FILTER (tips > 0) AS tipped_trips,
    count(*) FILTER (tips IS NULL OR tips = 0) AS zero_tip_trips,
    count(*) FILTER (trip_duration_minutes > 90) AS trips_over_90min,
    count(*) FILTER (trip_miles > 30) AS trips_over_30mi,
    count(*) FILTER (driver_pay > 80) AS high_pay_trips
FROM fact_trips
GROUP BY ALL
