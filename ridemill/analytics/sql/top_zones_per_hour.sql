-- The fifteen busiest pickup zones of each hour.
SELECT
    pickup_hour,
    row_number() OVER (same_hour ORDER BY count(*) DESC, pu_location_id)::INTEGER AS rank,
    pu_location_id,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER same_hour AS share_of_hour
FROM fact_trips
GROUP BY pickup_hour, pu_location_id
WINDOW same_hour AS (PARTITION BY pickup_hour)
QUALIFY rank <= 15
