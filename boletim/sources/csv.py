"""Delimited extract files read with Spark's CSV source.

``csv_scan`` reads every file of a folder as one table: headers on, values
trimmed, and the header of every file checked against the schema so that a
file with reordered columns fails instead of being bound by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             sep: str = ";") -> DataFrame:
    """All CSV files under ``path`` as one DataFrame.

    With ``schema`` no inference pass is made; without it, types are inferred
    in one distributed pass.  ``enforceSchema`` is off, so every file's header
    must name the schema's columns in order.
    """
    reader = (spark.read.option("sep", sep).option("header", True)
              .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
              .option("enforceSchema", False).option("mode", "PERMISSIVE"))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def csv_infer_schema(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Inferred column types of the CSV files under ``path`` as ``(position, name, type)``."""
    schema = csv_scan(spark, path, sep=sep).schema
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, type string")
