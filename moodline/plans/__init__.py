"""End-to-end jobs over a folder of tables.

Each job is a function ``job(spark, data_dir, ...) -> DataFrame`` that reads
the tables it needs from ``data_dir`` (one ``<table>.parquet`` per table),
builds its plan from the operators and returns the result lazily.  Modules
keep SQL constants beside the jobs they describe; the SQL states the same
result for DuckDB over the same tables and serves as an executable
specification in the tests.
"""
