"""Batch jobs: functions that take ``(spark, inputs)``, read tables and return a DataFrame.

Jobs that write files also take an ``output`` directory. All other parameters are keyword
arguments with defaults, which the CLI exposes as options.
"""
