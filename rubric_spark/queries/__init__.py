"""Predefined jobs and reports over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

The table schemas are defined in :mod:`rubric_spark.sources.schemas`. Queries that store results write them to a new
directory under ``spark.checkpoint.dir``; call the underlying plan directly to choose the output path and settings.

Each module has a companion ``<module>_sql`` with independent DuckDB SQL implementations of the same queries, where
they can be expressed in SQL.
"""
