-- The time of the latest load.
SELECT max(ingested_at) AS latest_ingested_at FROM fact_trips
