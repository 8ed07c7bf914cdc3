"""loadkit: prepare, load and summarise batch tables with Spark.

The library is a set of plain functions over Spark DataFrames:

* ``loadkit.functions`` builds column expressions (cleaning strings, flooring
  timestamps, splitting CSV records and text lines).
* ``loadkit.operators`` turns DataFrames into DataFrames (cleaning, conforming
  to a target schema, schema drift, word counts, landed-file checks).
* ``loadkit.sources`` reads and writes CSV, text, catalog and JDBC tables.
* ``loadkit.plans`` holds the named jobs that combine them over a folder of
  Parquet tables.
* ``loadkit.streaming`` holds the Structured Streaming jobs.

Callers own the SparkSession; nothing here changes session settings or stops it.
"""

__version__ = "0.1.0"
