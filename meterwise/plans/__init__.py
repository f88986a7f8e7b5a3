"""Batch jobs.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that also write tables, reports
or models accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
