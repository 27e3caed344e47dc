-- Least squares per licence, from covariances in floating point.
WITH paid AS (
    SELECT
        hvfhs_license_num,
        trip_miles::DOUBLE AS x, trip_duration_minutes::DOUBLE AS y, driver_pay::DOUBLE AS z
    FROM fact_trips
    WHERE driver_pay IS NOT NULL
),
fits AS (
    SELECT
        hvfhs_license_num,
        count(*) AS trips,
        nullif(var_pop(x) * var_pop(y) - covar_pop(x, y) ** 2, 0) AS determinant,
        (covar_pop(x, z) * var_pop(y) - covar_pop(y, z) * covar_pop(x, y)) / determinant
            AS pay_per_mile,
        (covar_pop(y, z) * var_pop(x) - covar_pop(x, z) * covar_pop(x, y)) / determinant
            AS pay_per_minute,
        avg(z) - pay_per_mile * avg(x) - pay_per_minute * avg(y) AS base_pay
    FROM paid
    GROUP BY hvfhs_license_num
    HAVING count(*) >= 30
)
SELECT
    hvfhs_license_num, trips, base_pay, pay_per_mile, pay_per_minute,
    sqrt(avg((z - base_pay - pay_per_mile * x - pay_per_minute * y) ** 2)) AS rmse
FROM fits
JOIN paid USING (hvfhs_license_num)
GROUP BY ALL
