"""Jobs that move data between layers and maintain stored tables. All are safe to rerun."""
