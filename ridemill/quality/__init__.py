"""Data quality checks for deliveries before a load and for the fact table after it."""
