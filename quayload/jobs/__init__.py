"""Ready-made jobs over a data folder.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
table per name (``<data_dir>/<name>.parquet``): the load directory's lines
(``csv_lines``), the target catalog (``table_columns``, ``table_constraints``,
``key_sequences``) and the existing target tables.  Jobs that write (rejects,
audits, published tables) do so in a fresh folder inside the session's
``spark.checkpoint.dir``.
"""
