"""Predefined queries over a directory of project tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that persist data write to ``output_dir``, defaulting to a temporary directory scoped to the Spark
application. Each module has a companion ``*_sql`` module with equivalent DuckDB SQL used as a reference in tests.
"""
