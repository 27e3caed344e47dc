"""Storage I/O for raw deliveries, catalog tables, databases and exports."""
