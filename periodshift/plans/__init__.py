"""Whole reports. Each function takes a SparkSession and the folder that holds
the input tables, and returns a lazy DataFrame (or runs a job and returns
what it wrote)."""
