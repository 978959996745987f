"""Predefined queries. Each takes a SparkSession and the directory containing the input tables.

Queries write any outputs to a new directory under ``spark.checkpoint.dir``. Streaming queries process
all available input and then stop. To customize paths and parameters, call the jobs and operators directly.
"""
