"""Spark-native news recommendation and click-log analytics.

The package turns an article catalogue, an impression log and per-reader
reading histories into ranked article lists (popularity, user-based nearest
neighbours, TF-IDF and topic-model content similarity, matrix factorization
and a hybrid with a cold-start fallback), scores those lists against held-out
reads, and profiles the input tables for engagement and data quality.

Layout:

- ``tidings.sources``: declared schemas and readers for the input tables.
- ``tidings.functions``: reusable column expressions.
- ``tidings.operators``: DataFrame-to-DataFrame operators, one module per topic.
- ``tidings.plans``: table-level jobs, each a function of ``(spark, data_dir)``.
- ``tidings.streaming``: incremental versions of click-log jobs.
"""

__version__ = "0.1.0"
