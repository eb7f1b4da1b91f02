"""JSON message encoding.  NULL fields are omitted, as Spark's ``to_json`` does."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def json_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One JSON object per row holding the named columns, in ``value``."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in columns])).alias("value"))


def json_row(df: DataFrame) -> DataFrame:
    """The whole row as one JSON object, in ``value``."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))
