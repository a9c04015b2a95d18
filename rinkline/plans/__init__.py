"""Predefined jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output take a `path`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
