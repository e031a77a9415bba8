"""Predefined queries over a folder of Parquet tables.

Every query takes ``(spark, sf_dir)`` and returns a DataFrame, where ``sf_dir`` contains one
``<table>.parquet`` file or folder per table. Queries that write files also take ``output_dir``, which
defaults to a new folder under ``spark.checkpoint.dir``.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL, used as the reference in tests.
"""
