"""End-to-end jobs. Each takes paths, validates its inputs, writes tables and reads them back."""
