"""Projection, grouping, ordering and top-k steps over any DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_alias(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Select columns or expressions under display names (``{name: column}``)."""
    return df.select(*[(F.col(c) if isinstance(c, str) else c).alias(n) for n, c in mapping.items()])


def group_max(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column | str]) -> DataFrame:
    """Independent maximum of each measure per key, ignoring NULLs (partial + final aggregate)."""
    return df.groupBy(*keys).agg(*[F.max(c).alias(n) for n, c in measures.items()])


def peak(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Largest non-NULL value of each measure over the whole frame, as one row.

    An empty frame gives no row; a measure with no value is NULL.  This is one
    partial-plus-final aggregate, so every measure costs the same single scan.
    """
    aggs = [F.max(c).alias(n) for n, c in measures.items()]
    row = df.agg(*aggs, F.count(F.lit(1)).alias("_rows"))
    return row.filter(F.col("_rows") > 0).drop("_rows")


def top_k(df: DataFrame, expr: Column, name: str, k: int = 1) -> DataFrame:
    """The ``k`` largest values of ``expr``, NULLs last (top-k without a full sort)."""
    return df.select(expr.alias(name)).orderBy(F.desc_nulls_last(name)).limit(k)


def sort_by(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Total ascending order, NULLs first (range-partitioned sort)."""
    return df.orderBy(*[(F.col(k) if isinstance(k, str) else k).asc_nulls_first() for k in keys])


def first_distinct(df: DataFrame, order: Sequence[Column], n: int, position: str = "position") -> DataFrame:
    """The first ``n`` distinct rows of ``df`` in ``order``, numbered 1..n in ``position``.

    Every task sends its first few rows only, however often one of them is repeated.  If copies
    fill that space, the search goes on among the rows not found yet.  The result is small, so it
    is kept on the driver.
    """
    cols, most = df.columns, 4 * n
    full_order = [*order, *[F.col(c).asc_nulls_first() for c in cols]]
    found, rest = [], df
    while len(found) < n:
        top = rest.orderBy(*full_order).limit(most).collect()
        found += dict.fromkeys(top)
        if len(top) < most:
            break
        known = F.broadcast(df.sparkSession.createDataFrame(found, df.schema).alias("known"))
        same = [F.col(f"rest.`{c}`").eqNullSafe(F.col(f"known.`{c}`")) for c in cols]
        rest = df.alias("rest").join(known, same, "left_anti")
    numbered = [(i + 1, *row) for i, row in enumerate(found[:n])]
    return df.sparkSession.createDataFrame(numbered, T.StructType([T.StructField(position, T.IntegerType()), *df.schema.fields]))


def preview(df: DataFrame, n: int = 10, order_by: Sequence[Column] | None = None) -> DataFrame:
    """At most ``n`` rows for inspection; deterministic only with a unique ``order_by``."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
