"""Catalog operators: functions from DataFrames to lazy DataFrames, built from Spark's own operators."""
