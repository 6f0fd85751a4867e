"""strata: an incremental star-schema warehouse built on Apache Spark.

The package extracts changed rows from source tables by watermark, lands them
as Parquet (bronze), cleans and deduplicates them with checkpointed Structured
Streaming (silver), keeps type 1 and type 2 slowly changing tables and
computes KPI tables (gold). Every operator is a DataFrame function with no
hard-coded column names; the jobs in ``strata.plans`` compose them for the
music-streaming schema (users, artists, tracks, calendar and plays).

Layout:

* ``strata.functions`` - column expressions (buckets, cleaning, ISO weeks, email check)
* ``strata.operators`` - batch operators (SCD, data quality, joins, KPIs, sketches)
* ``strata.sources``   - source tables, watermark ingest, bronze sinks, schema drift, JDBC
* ``strata.streaming`` - silver streams, staging logs and incremental CDC targets
* ``strata.plans``     - named jobs that read a folder of source tables
"""

__version__ = "0.1.0"
