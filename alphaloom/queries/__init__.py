"""Predefined queries over a data directory that stores each table as `<table>.parquet`.

Each query is a function of (spark, data_dir) that applies operators or runs a full job with default
settings. Jobs write their tables to a new directory under `spark.checkpoint.dir`.

Each module has a companion `_sql` module with equivalent DuckDB SQL. Each statement uses the
query's name in uppercase and reads from views named after the tables. The tests compare the two.
"""
