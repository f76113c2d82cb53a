"""Data sources and sinks: the weather service, the landing zone and stored tables."""
