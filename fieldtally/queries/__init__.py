"""Predefined queries, each a function of `(spark, data_dir)` over a directory of input tables.

Each topic is a package containing its query functions and equivalent DuckDB SQL. The SQL is written
independently of the Spark code, and the tests compare the results of the two (see `crosscheck`).

A query that runs a write job uses a new scratch directory and returns the output read back from it.
To persist the output, call the job in `fieldtally.plans` or `fieldtally.streaming` with your own
output directory.
"""
