"""Batch jobs and reports.

Functions that take ``(spark, data_dir)`` read the input tables from that directory and return their
result. Jobs that also write tables accept a ``work_dir``, which defaults to a new scratch directory.
"""
