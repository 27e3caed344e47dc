-- The stored licences in order, with the table's range of dates.
SELECT
    hvfhs_license_num,
    row_number() OVER (ORDER BY hvfhs_license_num)::INTEGER AS list_position,
    (SELECT min(pickup_date) FROM fact_trips) AS min_date,
    (SELECT max(pickup_date) FROM fact_trips) AS max_date
FROM fact_trips
GROUP BY hvfhs_license_num
