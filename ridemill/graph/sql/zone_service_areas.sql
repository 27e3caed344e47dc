-- The zones that chains of main destinations connect, in either direction.
WITH RECURSIVE zones AS (
    SELECT DISTINCT unnest([pu_location_id, do_location_id]) AS location_id FROM fact_trips
),
links AS (
    SELECT pu_location_id AS location_id, do_location_id AS main_destination
    FROM fact_trips
    WHERE pu_location_id <> do_location_id
    GROUP BY pu_location_id, do_location_id
    QUALIFY 1 = row_number() OVER (
        PARTITION BY pu_location_id ORDER BY count(*) DESC, do_location_id
    )
),
neighbours (other, beyond) AS (
    SELECT location_id, main_destination FROM links
    UNION SELECT main_destination, location_id FROM links
),
connected (location_id, other) AS (
    SELECT location_id, location_id FROM zones
    UNION SELECT location_id, beyond FROM connected JOIN neighbours USING (other)
)
SELECT location_id, main_destination, min(other) AS area_id, count(*)::INTEGER AS area_zones
FROM connected
LEFT JOIN links USING (location_id)
GROUP BY ALL
