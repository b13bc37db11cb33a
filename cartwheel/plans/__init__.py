"""Report jobs.  Each public job takes ``(spark, folder, ...)``, reads the tables
it needs from ``folder`` and returns a DataFrame; jobs that publish files also
take an output folder (by default one under the session's shared folder).

The ``*_SQL`` constants beside the jobs state the same results in plain SQL
over views named after the tables; the test suite runs them in DuckDB and
compares.
"""
