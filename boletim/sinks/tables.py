"""Catalog tables and audits of what was stored."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.sinks.folders import count_folders, read_folders, write_folders
from boletim.storage import local_path, mark_complete, path_exists, session_settings, writing_many_folders

# Marker written for NULL in delimited-text tables: a control character, so no ordinary text equals it.
TEXT_NULL_MARKER = "\u0001"
# The table appears empty first and gets its marker once its rows are there; partitions are found without their sizes.
FILLED_LATER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false", "spark.sql.hive.gatherFastStats": "false"}
# Options under which text comes back as it was: padding, quotes, line breaks and microseconds included.
TEXT_OPTIONS = {
    "nullValue": TEXT_NULL_MARKER, "header": "true", "multiLine": "true", "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_database(spark: SparkSession, table: str) -> None:
    """Create the database of a qualified table name when it is missing."""
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.')[0]}`")


def attach_table(spark: SparkSession, table: str, path: str) -> bool:
    """True if ``table`` can be read, registering the Parquet files at ``path`` if the catalog lost it.

    A new process with an empty catalog finds the rows that an earlier one stored.
    """
    if spark.catalog.tableExists(table):
        return True
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return False
    create_database(spark, table)
    spark.catalog.createTable(table, path=path, source="parquet")
    if any(c.isPartition for c in spark.catalog.listColumns(table)):
        spark.catalog.recoverPartitions(table)
    return True


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions of ``table`` that ``df`` holds rows for."""
    spark = df.sparkSession
    with writing_many_folders(spark), session_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        df.write.mode("overwrite").insertInto(table)


def text_options(fmt: str, options: Mapping[str, str] | None = None) -> dict[str, str]:
    """Writer options, with a distinct NULL marker for delimited text."""
    opts = dict(options or {})
    if fmt == "csv":
        opts = TEXT_OPTIONS | opts
    return opts


def write_partitioned_table(df: DataFrame, table: str, by: Sequence[str], path: str,
                            format: str = "parquet", mode: str = "overwrite",
                            options: Mapping[str, str] | None = None) -> None:
    """Replace an external catalog table at ``path`` with one directory per key of ``by``.

    Rows are rebalanced on the partition keys before the write: adaptive
    execution then gives each key about one file and splits a hot key (one
    that holds a large share of rows) over several tasks instead of one.
    On disks that all tasks reach, Parquet and plain delimited text are
    written by ``write_folders``, which costs much less for each key.
    """
    spark = df.sparkSession
    create_database(spark, table)
    rows = df.hint("rebalance", *by)
    folder = local_path(spark, path) if mode == "overwrite" and format in ("parquet", "csv") and not options else None

    def save(part: DataFrame) -> None:
        (part.write.format(format).mode(mode).partitionBy(*by).options(**text_options(format, options))
         .option("path", path).saveAsTable(table))

    with writing_many_folders(spark):
        if folder is None:
            save(rows)
            return
        with session_settings(spark, FILLED_LATER):
            save(df.limit(0))
            try:
                write_folders(rows, by, folder, text_options(format) if format == "csv" else None)
                spark.catalog.recoverPartitions(table)
            except BaseException:
                spark.sql(f"DROP TABLE {_quote(table)}")  # only its registration: the table is external
                raise
        mark_complete(spark, path)


def read_whole_table(spark: SparkSession, table: str, by: Sequence[str], path: str, format: str = "parquet") -> DataFrame:
    """All rows of a table that ``write_partitioned_table`` has just stored at ``path`` without options of its own.

    Many small files on local disks cost much less this way; to read only some keys, filter ``spark.table`` instead.
    """
    stored, folder = spark.table(table), local_path(spark, path)
    if folder is None or format not in ("parquet", "csv"):
        return stored
    return read_folders(spark, by, folder, stored.schema, text_options(format) if format == "csv" else None)


def write_managed_table(df: DataFrame, table: str, format: str = "parquet",
                        mode: str = "errorifexists", options: Mapping[str, str] | None = None) -> None:
    """Save ``df`` as a managed catalog table; by default fail if it exists."""
    create_database(df.sparkSession, table)
    df.write.format(format).mode(mode).options(**text_options(format, options)).saveAsTable(table)


def _parquet_folders(spark: SparkSession, table: str, by: Sequence[str] = ()) -> str | None:
    """Where a Parquet table partitioned by ``by`` lies, if that is on disks that all tasks reach."""
    keys = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    if not keys or not set(by) <= set(keys):
        return None
    about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").collect()}
    return local_path(spark, about["Location"]) if about["Provider"].lower() == "parquet" else None


def storage_audit(df: DataFrame, by: Sequence[str] = ("municipio",), table: str | None = None) -> DataFrame:
    """Rows, data files and bytes per partition of a stored file-source table.

    Uses the scan's hidden ``_metadata`` column, so it counts what is really
    on storage.  Files without rows do not appear.  If ``df`` is a whole table,
    name it as ``table``: on local disks only the end of each file is read then.
    """
    folder = _parquet_folders(df.sparkSession, table, by) if table else None
    if folder:
        keys = [F.col(name).cast(df.schema[name].dataType).alias(name) for name in by]
        per_file = count_folders(df.sparkSession, by, folder).filter("_rows > 0").select(*keys, "_rows", "_size")
    else:
        files = df.select(*by, F.col("_metadata.file_path").alias("_file"),
                          F.col("_metadata.file_size").alias("_size"))
        per_file = files.groupBy(*by, "_file", "_size").agg(F.count(F.lit(1)).alias("_rows"))
    return per_file.groupBy(*by).agg(
        F.sum("_rows").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("_size").cast("bigint").alias("bytes"))


def _row_count(spark: SparkSession, table: str) -> DataFrame:
    """``rows`` of a table; on local disks those of a partitioned one are what its files say of themselves."""
    folder = _parquet_folders(spark, table)
    if folder:
        return count_folders(spark, [], folder).agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"))
    return spark.table(table).agg(F.count(F.lit(1)).alias("rows"))


def catalog_audit(spark: SparkSession, database: str | None = None) -> DataFrame:
    """``(database, table, type, rows)`` for every saved table of a database.

    Temporary views are not listed.  The row counts of all tables run as one
    union of aggregates.
    """
    db = database or spark.catalog.currentDatabase()
    tables = [t for t in spark.catalog.listTables(db) if not t.isTemporary]
    frames = [_row_count(spark, f"{db}.{t.name}").select(
        F.lit(db).alias("database"), F.lit(t.name).alias("table"), F.lit(t.tableType).alias("type"),
        F.col("rows").cast("bigint")) for t in tables]
    if not frames:
        return spark.createDataFrame([], "database string, table string, type string, rows bigint")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
