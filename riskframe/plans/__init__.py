"""Predefined batch jobs.

Every job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that
write tables or models also take an ``output`` directory. The ``*_sql`` modules provide DuckDB SQL
reference implementations of the deterministic jobs, and the tests compare the results.
"""
