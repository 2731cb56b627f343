"""Batch job entry points.

A job is a function ``job(spark, data_dir, ...)`` that reads tables from a directory and returns its
result. Jobs that write tables or reports also take ``out_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``. All other settings are keyword arguments, exposed as command-line
options.
"""
