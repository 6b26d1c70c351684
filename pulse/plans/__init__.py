"""Jobs: each reads the tables of a data folder, runs operators and returns (or writes)
the result. Every job takes ``(spark, root)`` where ``root`` holds one Parquet file per
table. SQL constants beside a job state the same result for DuckDB over the same tables and
serve as its independent check."""
