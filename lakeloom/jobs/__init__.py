"""Ready-made jobs over a folder of source tables.

Each job is a function ``(spark, tables_dir) -> DataFrame``: it reads the
catalog and media tables stored as ``<tables_dir>/<name>.parquet``, runs
one step or one whole run of the shipped specs, and returns the result.
Jobs that write lake tables use a fresh lake under the session's shared
work folder (``spark.checkpoint.dir``) and return what was stored there.
"""
