"""salesloom: catalogue ingestion and sales-snapshot analytics on Spark.

The package turns landed API pages into typed course and article tables,
keeps dimensions current by upsert, appends an append-only fact of prices and
cumulative sales counters, and derives daily snapshots, trends and summaries.
Every operator is a DataFrame-to-DataFrame function planned by Catalyst; only
sources, sinks and the jobs in ``salesloom.plans`` perform I/O.
"""

__all__ = ["session", "schemas"]
