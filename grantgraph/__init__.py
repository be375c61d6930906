"""grantgraph: patent cleaning, trend reports and a property graph, all as Spark DataFrame jobs.

Subpackages:

- ``functions``: column expressions (tokenizing, stop words, date parts, owner names).
- ``sources``: delimited and Parquet scans and sinks, row ranges, graph storage.
- ``operators``: table operators (cleaning, reports, text analytics, sketches) and
  graph operators (loading, lookups, degrees, traversal, edits, change logs).
- ``plans``: whole jobs over a folder of tables, each a function of ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming versions of ingest, monthly counts and graph upserts.
"""

__version__ = "0.1.0"
