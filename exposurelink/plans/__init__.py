"""Predefined queries over a directory of Parquet tables; each takes ``(spark, data_dir)``.

Queries that publish tables write to a new schema under ``spark.checkpoint.dir``, so they never
modify production tables. Each topic's ``*_sql`` module defines the equivalent queries in DuckDB SQL.
"""
