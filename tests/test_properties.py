"""Results do not depend on how the input is partitioned or ordered."""

import pytest
from pyspark.sql import functions as F

from boletim.functions.json import json_columns, json_row
from boletim.plans import aggregates, indicators, reports, series
from boletim.sources.tables import read_table
from tests.compare import canon_rows
from tests.conftest import data_root

QUERIES = [
    ("headline", indicators.headline_indicators),
    ("regional", reports.regional_summary),
    ("current", series.panel_current_revision),
    ("gaps", series.panel_gap_fill),
    ("states", aggregates.state_daily_totals),
    ("latest", indicators.latest_snapshot_by_place),
]


@pytest.mark.parametrize("name,query", QUERIES)
def test_partitioning_and_order_do_not_change_results(spark, name, query):
    panel = read_table(spark, f"{data_root()}/odd", "painel")
    shuffled = panel.repartition(13, F.rand(7)).orderBy(F.rand(11)).coalesce(5)
    assert canon_rows(query(panel).collect()) == canon_rows(query(shuffled).collect())


def test_json_encoders(spark):
    df = spark.createDataFrame([(1, None, "a")], "x int, y string, z string")
    assert json_columns(df, ["x", "y"]).first().value == '{"x":1}'
    assert json_row(df).first().value == '{"x":1,"z":"a"}'
