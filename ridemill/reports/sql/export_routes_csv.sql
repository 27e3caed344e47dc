-- The export holds the busiest routes without their rank.
SELECT * EXCLUDE (rank) FROM (
-- include: top_routes
)
