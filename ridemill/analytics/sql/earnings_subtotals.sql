-- Totals by month, licence and zone, rolled up.
SELECT
    CASE grouping(pickup_month, hvfhs_license_num, pu_location_id)
        WHEN 0 THEN 'zone' WHEN 1 THEN 'license' WHEN 3 THEN 'month' ELSE 'all'
    END AS grain,
    pickup_month, hvfhs_license_num, pu_location_id,
    count(*) AS trips,
    sum(coalesce(trip_miles, 0))::DECIMAL(20, 2) AS total_miles,
    sum(coalesce(driver_pay, 0))::DECIMAL(20, 2) AS total_driver_pay,
    sum(coalesce(tips, 0))::DECIMAL(20, 2) AS total_tips
FROM (SELECT *, date_trunc('month', pickup_date)::DATE AS pickup_month FROM fact_trips)
GROUP BY ROLLUP (pickup_month, hvfhs_license_num, pu_location_id)
HAVING count(*) > 0
