-- Each licence's trips by the days they took to be loaded.
WITH lags AS (
    SELECT hvfhs_license_num, (ingested_at::DATE - pickup_date)::INTEGER AS lag_days FROM fact_trips
)
SELECT hvfhs_license_num, lag_days, count(*) AS trips, max(share) AS cumulative_share
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY hvfhs_license_num ORDER BY lag_days) AS share FROM lags
)
GROUP BY ALL
