"""Road-crash analytics on Spark.

The package turns yearly crash releases into warehouse tables and dashboard
models, all as DataFrame functions that Catalyst plans and Spark executes:

- ``sources``: warehouse tables, release archives, landed CSV files and sinks.
- ``functions``: column expressions (label comparison, lenient casts, buckets,
  exact rounding).
- ``operators``: reusable relational building blocks (modes, top-k, surrogate
  keys, approximate counts).
- ``plans``: staging views, the seventeen dashboard models, reports, data
  checks, ingest, cleaning and insert-only loading.
- ``streaming``: the same loading and counting as Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
