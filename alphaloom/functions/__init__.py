"""Column expressions: numeric helpers, aggregates over daily series, and calendar labels."""
