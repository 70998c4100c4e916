"""fraudscope: profiling, feature preparation and classifier jobs for labelled card
transactions in which fraud is rare, written as Spark DataFrame, SQL and ML jobs.

Layout:

- ``functions``  column expressions (hour of day, day labels, amount bins, keyed hashes)
- ``sources``    declared-schema readers and writers (Parquet tables, CSV folders, feed files)
- ``operators``  reusable DataFrame operators (profiles, cross-tabs, exact running totals,
                 sampling, features, metrics, models)
- ``plans``      end-to-end jobs that read a folder of tables and return a result DataFrame
- ``streaming``  Structured Streaming versions of the ingestion and enrichment jobs
"""

__version__ = "0.1.0"
