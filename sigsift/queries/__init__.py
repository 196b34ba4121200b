"""Named queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files also take an output
directory, which defaults to a new subdirectory of the shared checkpoint directory. A ``*_SQL`` constant next to a
query holds the equivalent DuckDB SQL, and the tests compare the two results.
"""
