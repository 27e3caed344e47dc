"""Dashboard reports, their summary tables and load monitoring."""
