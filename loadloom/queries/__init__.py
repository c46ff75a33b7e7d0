"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that wrap a file-based or streaming job replay the table as the job's input, run the job in a
scratch directory on shared storage, and return its stored output. Each module has a ``*_sql`` counterpart
with reference implementations in plain DuckDB SQL, which are not designed to scale; the tests compare the two.
"""
