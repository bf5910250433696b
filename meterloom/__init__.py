"""PySpark ingestion, planning and reporting jobs for building energy data.

Every job has an entry point ``job(spark, data_dir, *, parameters...)`` that reads the landed
tables under ``data_dir``, writes any outputs to a warehouse directory and returns its result as
a DataFrame. The underlying transformations are plain functions that operate on DataFrames.
"""
