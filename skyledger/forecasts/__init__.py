"""Resolve overlapping forecasts and verify them against observations."""
