"""Predefined jobs that run on a folder of project tables.

Every job is a function `(spark, data_dir)` that returns a DataFrame. Jobs that also write files
take `out_dir`, which defaults to a new folder under `spark.checkpoint.dir`.
"""
