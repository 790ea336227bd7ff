"""Batch jobs.

Each job is a function that takes ``(spark, data_dir)`` plus keyword options and returns a DataFrame.
Jobs that write files take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module contains DuckDB reference queries for the corresponding jobs.
They favor readability over performance, and the tests compare each job's output against them.
"""
