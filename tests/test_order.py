"""Queries whose row order is part of the result return it in that order."""

from boletim import jobs
from tests.conftest import data_root

SORT_KEYS = ["regiao", "municipio", "data", "codmun", "arquivo", "publicado_em"]


def nulls_first_key(row, keys):
    # NULL sorts before any value; text compares by UTF-8 bytes, as Spark orders strings
    out = []
    for k in keys:
        v = row[k]
        if isinstance(v, str):
            v = v.encode("utf-8")
        out.append((v is not None, v if v is not None else 0))
    return tuple(out)


def test_panel_sorted_is_in_total_order(spark):
    rows = jobs.panel_sorted(spark, f"{data_root()}/odd").collect()
    keys = [nulls_first_key(r.asDict(), SORT_KEYS) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == spark.read.parquet(f"{data_root()}/odd/painel.parquet").count()


def test_regional_summary_is_in_region_order(spark):
    rows = jobs.regional_summary(spark, f"{data_root()}/odd").collect()
    keys = [nulls_first_key(r.asDict(), ["Regiao"]) for r in rows]
    assert keys == sorted(keys) and len(set(keys)) == len(keys)


def test_preview_and_top_k_positions(spark):
    preview = jobs.panel_preview(spark, f"{data_root()}/odd").collect()
    assert sorted(r.position for r in preview) == list(range(1, len(preview) + 1))
    top = jobs.top_k_incidence_places(spark, f"{data_root()}/odd").collect()
    ranked = sorted(top, key=lambda r: r["rank"])
    values = [r.incidencia for r in ranked]
    assert values == sorted(values, reverse=True) and len(top) == 10
