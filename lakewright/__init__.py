"""lakewright: maintenance and analytics jobs for a date-partitioned data lake on Spark.

The package is organised by what a piece of code is:

- ``functions``: Column-level helpers (lenient casts, Sunday weeks, CSV lines, patterns).
- ``operators``: ``DataFrame -> DataFrame`` transformations with no side effects.
- ``sources``: readers and writers (partitioned scans, JSON pages, export chunks,
  delimited files, JDBC).
- ``plans``: whole jobs that read tables from a folder or catalog, run operators and
  commit results (migration, repair, versioning, reports, audits, drift audits).
- ``streaming``: Structured Streaming versions of the jobs that keep results current.

Every job runs on Spark; the driver only ever holds partition names and job parameters.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
