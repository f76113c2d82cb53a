"""Data quality checks and repairs.

Covers bad replies, invalid readings, ambiguous cities and incomplete loads.
"""
