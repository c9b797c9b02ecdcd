"""Predefined queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries that write tables run their job in a scratch directory and return the result; call the job directly to choose
the paths. The ``sql`` directory holds DuckDB reference SQL for most queries, which the tests compare results against.
"""
