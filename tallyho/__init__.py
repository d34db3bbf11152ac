"""tallyho: trip analytics, text features, nearest-neighbour search and
linear / logistic models, written as Spark DataFrame jobs.

Layers:

* ``sources``   – readers for raw line tables and text files, and sinks.
* ``functions`` – Column expressions (numeric tests, tokenising, stemming).
* ``operators`` – DataFrame -> DataFrame building blocks.
* ``plans``     – end-to-end jobs: ``job(spark, tables, out=None, ...)``.
* ``streaming`` – Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
