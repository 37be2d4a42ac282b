"""Structured Streaming jobs.

Each job processes its backlog and returns, or runs continuously with ``follow=True``. On restart,
it resumes from its checkpoint. Most subclass `consumer.Consumer`. The queries with the signature
``(spark, data_dir)`` run a job over a dataset folder and return its stored output.
"""
