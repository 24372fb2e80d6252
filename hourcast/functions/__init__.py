"""Scalar and aggregate functions. Each takes Spark SQL expressions and returns a SQL expression."""
