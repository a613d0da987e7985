"""Batch jobs, grouped by domain. Each job takes a SparkSession and a directory of tables and returns a DataFrame."""
