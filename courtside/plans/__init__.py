"""Runnable jobs: each reads the tables under a folder and returns a DataFrame.

Every function here takes ``(spark, location)``, where ``location`` holds one
parquet file or folder per table (``users.parquet``, ``reservations.parquet``
...), and runs one operator with its default parameters.
"""
