"""Multi-step jobs that modify tables: loads, recovery and maintenance."""
