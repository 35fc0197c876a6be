"""Structured Streaming forms of the booking, payment, revenue and traffic jobs.

Streams read the exported files with declared schemas.  Progress and state are kept
under ``spark.checkpoint.dir`` (read from the session; a caller may pass another
shared folder), so that a later run goes on where the last one stopped.
"""
