"""Batch jobs and reports.

Each module defines jobs that take DataFrames, tables and connections, followed by the queries that
run them on a dataset directory. Every query has the signature ``(spark, data_dir)``.
"""
