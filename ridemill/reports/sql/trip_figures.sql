-- A common table expression for the other files: every figure of the `selected` trips, at each
-- grain that a report shows.
figures AS (
    SELECT
        CASE
            WHEN grouping(pickup_date) = 0 THEN 'date'
            WHEN grouping(pickup_hour) = 0 THEN 'hour'
            WHEN grouping(do_location_id) = 0 THEN 'route'
            WHEN grouping(pu_location_id) = 0 THEN 'zone'
            ELSE 'all'
        END AS grain,
        pickup_date, pickup_hour, pu_location_id, do_location_id,
        count(*) AS trips,
        avg(trip_miles) AS avg_trip_miles,
        avg(trip_duration_minutes) AS avg_duration_min,
        avg(driver_pay) AS avg_driver_pay,
        avg(tips) AS avg_tip,
        sum(coalesce(driver_pay, 0))::DECIMAL(20, 2) AS total_driver_pay,
        sum(coalesce(tips, 0))::DECIMAL(20, 2) AS total_tips,
        count(*) FILTER (tips > 0) / nullif(count(*), 0) AS tip_rate,
        avg(driver_pay / trip_miles) FILTER (trip_miles <> 0) AS avg_pay_per_mile,
        sum((trip_duration_minutes > 90)::INTEGER)::BIGINT AS trips_over_90min,
        sum((trip_miles > 30)::INTEGER)::BIGINT AS trips_over_30mi,
        sum((tips IS NULL OR tips = 0)::INTEGER)::BIGINT AS zero_tip_trips,
        sum((driver_pay > 80 IS TRUE)::INTEGER)::BIGINT AS high_pay_trips,
        row_number() OVER (
            PARTITION BY grain ORDER BY trips DESC, pickup_hour, pu_location_id, do_location_id
        )::INTEGER AS rank
    FROM selected
    GROUP BY GROUPING SETS (
        (), pickup_date, pickup_hour, pu_location_id, (pu_location_id, do_location_id)
    )
)
