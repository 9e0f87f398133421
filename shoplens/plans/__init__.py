"""The jobs users run. Each takes ``(spark, tables_dir)`` and returns a
DataFrame; ``tables_dir`` holds the five raw tables as Parquet."""
