"""End-to-end jobs and named queries over a folder of input tables.

Each query function takes ``(spark, tables_dir)`` and returns a DataFrame;
its equivalent SQL (DuckDB dialect, over views named after the tables) sits
beside it as a module constant and states the same result declaratively.
"""
