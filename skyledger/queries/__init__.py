"""Predefined queries over a folder of input tables.

Each query is a function that takes `(spark, data_dir)` and returns a DataFrame. Queries that write
files or tables use a new workspace under the shared folder, then read back and return the output.

If a query can be expressed in SQL, a `<QUERY>_SQL` constant follows the function. This is an
independent, unoptimised DuckDB reference implementation that the tests compare with the Spark code.
"""
