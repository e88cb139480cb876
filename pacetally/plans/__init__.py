"""Named queries over a dataset directory.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. If the query can be expressed in
DuckDB, its reference SQL is defined next to it in a constant ending in ``_SQL``, and the tests compare both results.
"""
