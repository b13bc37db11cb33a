"""Retail activity-log analytics on PySpark.

The library turns an e-commerce activity log (one row per click, add-to-cart,
purchase or favourite) plus user profiles into rankings, share reports,
behaviour features and a repeat-buyer model.  Every function builds a lazy
DataFrame plan; Spark decides how to run it.  The library never creates a
SparkSession.

Layout:

* ``sources``   - table loaders with declared schemas, text/CSV readers, sinks,
                  raw log-line parsing.
* ``functions`` - column expressions (code cleaning, dates, text rendering).
* ``operators`` - reusable DataFrame -> DataFrame steps (filters, profile
                  cleaning, top-k, shares, pair activity, forward fill).
* ``plans``     - one job per report: ``job(spark, folder, ...) -> DataFrame``.
* ``streaming`` - Structured Streaming jobs over arriving log files.
"""

__version__ = "0.1.0"
