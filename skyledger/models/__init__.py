"""Models trained on historical data. Each is stored as plain tables that are used for inference."""
