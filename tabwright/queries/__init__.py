"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that can be expressed in plain SQL have a reference DuckDB query defined alongside them as a constant, and
the tests compare the two results. The reference SQL favours clarity, targets small tables and never runs on Spark.
Queries that write files use the session's shared directory.
"""
