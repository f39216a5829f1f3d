"""Predefined loads and reports over an asset manager's tables.

Each query takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet table per input, and returns
a DataFrame. Queries that write data use a fresh :class:`~tablecook.workspace.Workspace` and return the output
read back from it. Each module has a companion ``*_sql`` module with equivalent DuckDB SQL for the tests.
"""
