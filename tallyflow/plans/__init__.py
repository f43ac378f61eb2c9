"""End-to-end jobs, one module per data domain.

Each module offers operators on DataFrames and ``*_job(spark, data_dir)`` functions
that read the domain's tables from a folder of Parquet tables and return the lazy
result. Where SQL can state a result, the module carries it as a constant named for
what it computes; it is written for DuckDB over the same tables and serves as an
independent check.
"""
