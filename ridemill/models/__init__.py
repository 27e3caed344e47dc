"""Trip and demand models.

Every model uses the full training set but scans the trips a fixed number of times. Trips are
aggregated into weighted groups or sums, and iterative fitting runs only on those aggregates.
"""
