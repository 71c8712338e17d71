"""Predefined jobs and reports.

Each takes a SparkSession and input data, and returns a DataFrame. The input is either a directory of Parquet
source tables, which uses the default settings, or a ``Stock`` with custom sources and settings. Jobs that write
tables use a new directory under ``spark.checkpoint.dir``; to choose the output directory, use the underlying
classes in ``stockalign.plans`` and ``stockalign.streaming``.
"""
