-- The counters of four deliveries loaded in order.
WITH
-- include: checked_deliveries
SELECT
    sources.source,
    (SELECT count(*) FROM parsed WHERE parsed.source = sources.source) AS rows_read,
    (SELECT count(*) FROM kept WHERE kept.source = sources.source) AS rows_kept,
    (SELECT count(*) FROM first_seen WHERE first_seen.source = sources.source) AS rows_inserted
FROM unnest(
    ['raw_trips', 'raw_trips_resent', 'raw_trips_text', 'raw_trips_bare']
) AS sources (source)
