-- For the other files: each trip once for every saved filter that selects it.
SELECT filter_id, fact_trips.*
FROM fact_trips
JOIN report_filters
    ON pickup_hour BETWEEN hour_from AND hour_to
    AND (start_date IS NULL OR end_date IS NULL OR pickup_date BETWEEN start_date AND end_date)
    AND (coalesce(len(licenses), 0) = 0 OR list_contains(licenses, hvfhs_license_num))
