"""quotemill: market-snapshot ETL and analytics on Apache Spark.

The library polls a quote provider, lands raw JSON responses, stages them into
a typed processed zone, gates and loads a fact table, and answers analytical
and monitoring questions over the result. Every step is a DataFrame
transformation, so Catalyst plans it and the cluster runs it.

Subpackages:

- ``sources``   readers: tables, raw bodies, object listings, the quote poller
- ``functions`` column expressions: JSON bodies, timestamps, measures
- ``operators`` reusable DataFrame -> DataFrame building blocks
- ``sinks``     writers: raw landing, processed zone, fact table, CSV snapshots
- ``plans``     the jobs and queries, each a function of ``(spark, root)``
- ``streaming`` Structured Streaming versions of ingest and monitoring
"""

__version__ = "0.1.0"
