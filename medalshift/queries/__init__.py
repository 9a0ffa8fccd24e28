"""Predefined queries: functions of ``(spark, data_dir)`` that use the default study configuration.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that write tables create a new temporary
warehouse on every call. Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the
tests use as the reference implementation.
"""
