-- Each date's most trips under way, from trips cut into one piece per date.
WITH pieces AS (
    SELECT
        midnight::DATE AS service_date,
        greatest(pickup_datetime, midnight) AS starts,
        least(dropoff_datetime, midnight + INTERVAL 1 DAY) AS ends
    FROM (
        SELECT *, unnest(range(pickup_datetime::DATE, dropoff_datetime, INTERVAL 1 DAY)) AS midnight
        FROM fact_trips
        WHERE dropoff_datetime > pickup_datetime
    )
),
levels AS (
    SELECT *, sum(change) OVER (PARTITION BY service_date ORDER BY instant) AS under_way
    FROM (SELECT *, unnest([starts, ends]) AS instant, unnest([1, -1]) AS change FROM pieces)
)
SELECT service_date, under_way::BIGINT AS peak_trips, instant AS peak_at
FROM levels
QUALIFY row_number() OVER (PARTITION BY service_date ORDER BY under_way DESC, instant) = 1
