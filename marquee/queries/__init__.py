"""Jobs over the landed tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` (one ``<table>.parquet`` per table) and
returns its result lazily.  Jobs with side effects (tables written, streams
run) write under the session's shared folder (``spark.checkpoint.dir``) and
return what they wrote.  Where the result can be stated in SQL, the module
also holds that statement as a constant named after what it computes; the
tests run it in DuckDB over the same tables and compare.
"""
