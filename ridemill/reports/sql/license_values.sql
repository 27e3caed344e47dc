-- The stored licences.
SELECT hvfhs_license_num FROM fact_trips GROUP BY ALL
