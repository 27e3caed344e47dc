-- The yield of the first delivery.
SELECT rows_filtered_out, load_yield_pct FROM (
-- include: load_status
)
WHERE source = 'raw_trips'
