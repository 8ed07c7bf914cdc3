"""Named jobs over a folder of Parquet tables.

Each job takes the SparkSession and the folder holding the tables (plus its own
parameters) and returns a DataFrame; jobs that write return what they read back.
"""
