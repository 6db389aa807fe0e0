"""quarry: batch and streaming analytics for web logs, prose and small lookup tables on Spark.

Every job is a plan of Spark DataFrame expressions: tables are read with ``spark.read``, work is
expressed with built-in column functions, joins, aggregates and windows, and Catalyst chooses the
physical strategy. Modules:

* ``sources``   - table and file readers and writers, including build-once saved tables.
* ``functions`` - column expressions: tokenizers, numeric buckets, timestamp helpers.
* ``operators`` - reusable DataFrame operators: sessionization, lookups, global numbering, sets.
* ``plans``     - the end-to-end jobs, one module per data domain.
* ``streaming`` - Structured Streaming versions of the access-log jobs.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
