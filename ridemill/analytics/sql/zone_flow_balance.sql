-- Pickups and dropoffs by zone and hour.
SELECT
    location_id,
    hour_of_day,
    count(*) FILTER (is_pickup) AS pickups,
    count(*) FILTER (NOT is_pickup) AS dropoffs,
    dropoffs - pickups AS net_inflow
FROM (
    SELECT pu_location_id AS location_id, pickup_hour AS hour_of_day, true AS is_pickup
    FROM fact_trips
    UNION ALL SELECT do_location_id, hour(dropoff_datetime)::SMALLINT, false FROM fact_trips
)
GROUP BY location_id, hour_of_day
