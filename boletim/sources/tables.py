"""Staged tables: one Parquet file or folder per table under a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the staged table ``name`` (``<source_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def table_scan(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """Read a catalog table; a bare name resolves in ``database`` or the current one."""
    name = f"{database}.{table}" if database and "." not in table else table
    return spark.table(name)
