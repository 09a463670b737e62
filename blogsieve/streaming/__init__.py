"""Streaming jobs that incrementally update stored tables as new files arrive.

Each job ingests all files not yet processed for its ``output`` directory, in micro-batches of
``files_per_batch``, and returns the stored table. Rerunning with the same output resumes where
the previous run stopped, whether it finished or failed, and counts every input row exactly once.
Each table is a subdirectory of the output and is readable as plain Parquet.
"""
