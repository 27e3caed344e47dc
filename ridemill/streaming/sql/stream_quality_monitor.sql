-- Each licence's rows by the first cleaning rule they break.
WITH
-- include: checked_deliveries
SELECT
    hvfhs_license_num,
    count(*) AS rows_read,
    count(*) FILTER (broken_rule = 'missing_field') AS missing_field,
    count(*) FILTER (broken_rule = 'miles') AS bad_miles,
    count(*) FILTER (broken_rule = 'duration') AS bad_duration,
    count(*) FILTER (broken_rule = 'negative_amount') AS negative_amount,
    count(*) FILTER (broken_rule IS NULL) AS rows_kept
FROM checked
WHERE source = 'raw_trips'
GROUP BY hvfhs_license_num
