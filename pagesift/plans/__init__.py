"""Named queries. Each takes a SparkSession and a folder of Parquet tables and returns a DataFrame.

A query applies operators or a job to the tables. Job output is written to a new folder under
``spark.checkpoint.dir``. Where the result can be expressed in SQL, an equivalent DuckDB query is defined
alongside it.
"""
