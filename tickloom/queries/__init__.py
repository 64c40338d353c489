"""Predefined queries. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that write tables or run a
stream use a new scratch folder and return the output read back from it.

The ``NAME_SQL`` constant next to a query is its reference implementation in DuckDB SQL, written
for clarity rather than scale. The tests compare the two results.
"""
