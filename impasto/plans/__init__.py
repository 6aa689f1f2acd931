"""Predefined batch jobs over a data directory with one Parquet table per record type.

Every job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write files accept an
`output` directory, which defaults to a new directory under `spark.checkpoint.dir`.

Each constant ending in `_SQL` is the DuckDB reference query for the job above it. The tests
compare each job's output with the result of that query.
"""
