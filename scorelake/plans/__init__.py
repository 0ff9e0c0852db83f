"""Named queries. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

Queries that run a job create a new warehouse under the session's shared directory and return the
data that the job wrote there.
"""
