-- The hours of the week, ranked by mean trips.
WITH dated AS (SELECT *, isodow(pickup_date)::INTEGER AS iso_weekday FROM fact_trips),
weekdays AS (SELECT iso_weekday, count(DISTINCT pickup_date) AS dates FROM dated GROUP BY ALL)
SELECT
    iso_weekday,
    pickup_hour,
    count(*) AS trips,
    count(*) / dates AS avg_trips_per_day,
    avg(trip_duration_minutes) AS avg_duration_min,
    row_number() OVER (ORDER BY avg_trips_per_day DESC, iso_weekday, pickup_hour)::INTEGER AS rank
FROM dated
JOIN weekdays USING (iso_weekday)
GROUP BY iso_weekday, pickup_hour, dates
