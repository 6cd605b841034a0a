"""Batch jobs.

Each job consists of a DataFrame transformation that takes its thresholds as arguments, and an
entry point ``(spark, data_dir)`` that runs it on the feeds in a directory. Jobs that write output
also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
