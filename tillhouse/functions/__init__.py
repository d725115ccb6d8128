"""Scalar SQL expression helpers.

Each helper takes and returns Spark SQL expression strings, so tables, rules and metrics can be declared
as constants and serialized without a SparkSession. All expressions use built-in functions and are
independent of the session time zone and ANSI mode.
"""
