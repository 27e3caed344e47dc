"""Structured Streaming loads and reports that process files as they arrive.

No job uses a watermark, so late rows are never dropped and a bad timestamp cannot cause other
rows to be discarded.
"""
