-- One line for each row of the seven reports.
WITH selected AS (
-- include: filter_trips
),
-- include: dashboard_lines
