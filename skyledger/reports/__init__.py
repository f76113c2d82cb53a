"""Refined-layer reports on current weather, the week-ahead forecast and the forecast history."""
