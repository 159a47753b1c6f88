"""lodestar: self-service business analytics on Spark.

Messy uploaded tables (mixed-locale amounts, text dates, repeated rows) are
parsed, cleaned, profiled, related and aggregated with DataFrame and Spark SQL
operations, so the heavy work runs on the cluster and only small results reach
the driver.

Layout:
  functions/  Column builders (amount parser, date casts, text helpers, p-values)
  sources/    table readers, typed ingest, catalogue rows, fingerprints
  operators/  DataFrame -> DataFrame building blocks (aggregation, cleaning, joins, ...)
  plans/      spec -> plan builders that decide things before a job runs
              (pivot gates, cross-table join paths, fan-trap guards)
  streaming/  Structured Streaming jobs over file sources
  jobs/       the named analytics jobs: (spark, data_dir) -> DataFrame
"""

__all__ = ["session"]
