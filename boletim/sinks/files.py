"""File outputs: Snappy Parquet folders and search-index bulk files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_parquet_snappy(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Snappy-compressed Parquet; by default fail if the folder exists."""
    df.write.mode(mode).option("compression", "snappy").parquet(path)


def search_index_documents(df: DataFrame, index: str, id_cols: Sequence[str]) -> DataFrame:
    """Bulk-load pairs for a search index: ``doc_id``, ``action`` and ``document`` JSON lines.

    The id is the ``id_cols`` values joined by ``|`` (``null`` for NULL), so a
    rerun produces the same ids and reloading replaces instead of duplicating.
    Documents omit NULL fields.
    """
    doc_id = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in id_cols])
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
    document = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    return (df.withColumn("doc_id", doc_id)
            .select("doc_id", action.alias("action"), document.alias("document")))


def export_search_index(df: DataFrame, index: str, id_cols: Sequence[str], path: str,
                        mode: str = "errorifexists") -> DataFrame:
    """Write newline-delimited action and document lines as text files; return the pairs."""
    docs = search_index_documents(df, index, id_cols)
    docs.select(F.concat_ws("\n", "action", "document").alias("value")).write.mode(mode).text(path)
    return docs
