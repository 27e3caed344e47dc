-- A delivery's rows by date as dropped, repeated or stored.
WITH
-- include: checked_deliveries
, copies AS (SELECT *, count(*) AS copies FROM checked WHERE source = 'raw_trips' GROUP BY ALL)
SELECT
    pickup_date,
    sum(copies)::BIGINT AS rows_read,
    sum(if(broken_rule IS NULL, 0, copies))::BIGINT AS rows_dropped,
    sum(if(broken_rule IS NULL, copies - 1, 0))::BIGINT AS rows_repeated,
    count(*) FILTER (broken_rule IS NULL) AS trips_stored,
    100 * trips_stored / rows_read AS yield_pct
FROM copies
GROUP BY pickup_date
