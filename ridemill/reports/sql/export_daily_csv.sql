-- The export holds the daily trend.
-- include: daily_metrics
