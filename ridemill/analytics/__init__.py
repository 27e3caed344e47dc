"""Planning analytics on the fact table: demand, zones and earnings."""
