"""Load, validate and analyse ride-hailing trip records with PySpark."""

__version__ = "0.1.0"
