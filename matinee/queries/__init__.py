"""Predefined queries with default settings. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the Parquet tables defined in :mod:`matinee.sources.tables`. Queries that run a file-based
or streaming job stage those tables unchanged as files in scratch space, and write the job's output there too.
"""
