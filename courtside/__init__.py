"""courtside: booking, billing and utilization analytics for sports courts on Spark.

The package is organised as

* ``sources``   – typed reading of the exported tables and request logs, and
                  publishing of changed tables;
* ``functions`` – column expressions shared by the jobs (parsing request text,
                  collated comparison, money rounding, look-back periods);
* ``operators`` – DataFrame-to-DataFrame jobs (reports, listings, availability,
                  bulk changes, data quality);
* ``plans``     – runnable jobs that read a folder of tables and call operators;
* ``streaming`` – Structured Streaming forms of the request-driven jobs.
"""

from courtside.settings import Settings

__all__ = ["Settings"]
