"""Fermentation telemetry analytics on Spark.

The package turns landed hydrometer ("pill") and fridge-controller telemetry, batch registries,
recipe and yeast catalogues, chat commands and stored model answers into point-in-time snapshots
per batch and cutoff, and derives features, phases, recommendations, alerts and reports from them.

Layout:

- ``sources``: typed loads of the landed tables, payload parsing and idempotent reading ingest.
- ``functions``: column expressions shared by the jobs (decimals, local dates, phases, JSON).
- ``operators``: DataFrame-to-DataFrame building blocks (grids, as-of and range joins, features,
  dimensions, command processing, phases, reports).
- ``plans``: one job per named query, taking ``(spark, tables_dir)`` and returning a DataFrame.
- ``streaming``: Structured Streaming versions of ingest, silence alerts, phase alerts and
  chat-command application.
"""

__version__ = "0.1.0"
