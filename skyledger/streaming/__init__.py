"""Live tables: materialized results that Structured Streaming updates incrementally."""
