"""Graph analytics on trip data, with zones as nodes and observed routes as edges.

Each job aggregates trips to one row per route in a single pass and iterates on those rows only.
"""
