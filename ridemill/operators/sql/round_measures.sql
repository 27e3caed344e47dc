-- The rounded measures of the valid rows.
WITH
-- include: checked_deliveries
SELECT round_even(COLUMNS('miles|tips|pay|minutes') * 100, 0) / 100
FROM kept
WHERE source = 'raw_trips'
