"""Docket analytics on Spark.

Turns crawled federal-court case documents and judge mentions into a typed
case index, study cohorts, judge profiles and reports.  Every operator is a
DataFrame transformation built from Spark's own expressions, so Catalyst
plans, prunes and pushes filters down, and every job scales with the cluster.

Layout:

* ``functions`` - Column builders (date parsing, codes, per-document features).
* ``sources``   - readers for the input tables and files, and the table store.
* ``operators`` - DataFrame -> DataFrame operators (index, scopes, judges, ...).
* ``plans``     - named analyses over a table root, one function per result.
* ``streaming`` - Structured Streaming jobs that keep results current.
"""

__version__ = "0.1.0"
