"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

The directory holds the tables in `ordermill.schemas.TABLES` as `<name>.parquet`. Queries that run a
job write to a scratch directory and return the job's output. To persist that output, call the job
directly or use the command line.
"""
