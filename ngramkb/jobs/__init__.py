"""Ready-to-run jobs over a folder of named Parquet tables.

Each job is a function ``(spark, tables_dir) -> DataFrame``. Jobs that publish
files write them to a fresh run folder under the session's shared work folder
(``spark.checkpoint.dir``) and return what they published.
"""
