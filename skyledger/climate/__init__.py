"""Per-city climate analytics: summaries, time series, weather spells and trends."""
