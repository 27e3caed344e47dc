-- The stored trips of the delivery without amounts, apart from their keys and load time.
WITH
-- include: checked_deliveries
SELECT * EXCLUDE (loaded, source) FROM stored WHERE loaded = 'alone' AND source = 'raw_trips_bare'
