-- The daytime trips of two operators in November.
SELECT *
FROM fact_trips
WHERE pickup_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
    AND pickup_hour BETWEEN 6 AND 21
    AND hvfhs_license_num IN ('RH0101', 'RH0103')
