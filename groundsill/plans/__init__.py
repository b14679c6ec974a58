"""Predefined queries and jobs over a folder of tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Those that write also take ``output``,
which defaults to a new folder under ``spark.checkpoint.dir``.
"""
