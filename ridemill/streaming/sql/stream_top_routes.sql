-- The final ranking is that of the whole table.
-- include: top_routes
