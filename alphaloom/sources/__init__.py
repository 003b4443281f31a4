"""Table definitions and Parquet storage for workflow inputs and outputs."""
