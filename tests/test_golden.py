"""A seven-row panel with hand-computed answers, loaded from two delimited files.

The rows are made up for the test: one national total series, a padded and
accented name, one name in two regions, a downward correction, zero and NULL
denominators, a decimal overflow and a rounding tie.
"""

import decimal
import os

import pytest
from pyspark.sql import functions as F

from boletim.plans import indicators, publish, reports
from boletim.sources.csv import csv_scan

HEADER = ("regiao;municipio;data;populacaoTCU2019;casosAcumulado;casosNovos;obitosAcumulado;"
          "obitosNovos;Recuperadosnovos;emAcompanhamentoNovos")
ROWS_A = [
    "TOTAL;;2021-07-05;1000000;50000;900;1400;30;45000;3600",
    "TOTAL;;2021-07-06;1000000;50500;500;1420;20;46000;3080",
    "Norte; São João ;2021-07-05;2000;300;10;25;1;;",
]
ROWS_B = [
    "Norte;São João;2021-07-06;2000;295;-5;26;1;;",
    "Sul;São João;2021-07-06;8000;400;4;1;0;;",
    "Sul;Vila d'Oeste;2021-07-05;500;0;0;0;0;;",
    "Sul;A/B;2021-07-06;;2;0;2;0;;",
]


@pytest.fixture(scope="module")
def panel(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    for name, rows in [("a.csv", ROWS_A), ("b.csv", ROWS_B)]:
        (folder / name).write_text("\n".join([HEADER] + rows) + "\n", encoding="utf-8")
    df = csv_scan(spark, str(folder))
    # the national total rows have neither municipality nor state
    return df.withColumn("codmun", F.lit(None).cast("bigint")).withColumn("estado", F.lit(None).cast("string")) \
        .withColumn("arquivo", F.lit("golden")).withColumn("publicado_em", F.current_timestamp())


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_scan_trims_and_types(panel):
    assert panel.count() == 7
    names = {r.municipio for r in panel.select("municipio").collect()}
    assert "São João" in names and " São João " not in names
    assert dict(panel.dtypes)["data"] == "date"


def test_peaks(panel):
    got = one(indicators.headline_indicators(panel))
    assert got == {
        "Casos_Recuperados": 46000, "Em_Acompanhamento": 3600, "Casos_Acumulados": 50500,
        "Casos_Novos": 900, "Incidencia": decimal.Decimal("5050.0"), "Obitos_Acumulados": 1420,
        "Obitos_Novos": 30, "Letalidade": decimal.Decimal("100.0"), "Mortalidade": decimal.Decimal("142.0"),
    }


def test_single_indicators_equal_the_headline(panel):
    head = one(indicators.headline_indicators(panel))
    for ind in indicators.INDICATORS:
        fn = getattr(indicators, {
            "Casos_Recuperados": "recovered_cases", "Em_Acompanhamento": "under_follow_up",
            "Casos_Acumulados": "cumulative_cases", "Casos_Novos": "new_cases", "Incidencia": "incidence",
            "Obitos_Acumulados": "cumulative_deaths", "Obitos_Novos": "new_deaths", "Letalidade": "lethality",
            "Mortalidade": "mortality"}[ind.name])
        assert one(fn(panel))[ind.name] == head[ind.name]


def test_wider_precision_keeps_larger_rates(panel):
    assert one(indicators.incidence(panel, precision=18))["Incidencia"] == decimal.Decimal("15000.0")
    assert one(indicators.mortality(panel, precision=18))["Mortalidade"] == decimal.Decimal("1300.0")


def test_latest_total_snapshot(panel):
    got = one(indicators.latest_snapshot(panel, where=F.col("regiao") == "TOTAL"))
    assert (got["Casos_Recuperados"], got["Em_Acompanhamento"], got["Casos_Acumulados"], got["Casos_Novos"]) \
        == (46000, 3080, 50500, 500)
    assert (got["Obitos_Acumulados"], got["Obitos_Novos"]) == (1420, 20)
    assert (got["Incidencia"], got["Letalidade"], got["Mortalidade"]) == (
        decimal.Decimal("5050.0"), decimal.Decimal("2.8"), decimal.Decimal("142.0"))


def test_regional_summary_in_order(panel):
    rows = [tuple(r) for r in reports.regional_summary(panel).collect()]
    assert rows == [("Norte", 300, 26, "2021-07-06"), ("Sul", 400, 2, "2021-07-06"),
                    ("TOTAL", 50500, 1420, "2021-07-06")]


def test_lethality_message(panel):
    messages = {r.topic: r.value for r in publish.death_messages(indicators.headline_indicators(panel)).collect()}
    assert messages["topic-letalidade"] == '{"Letalidade":100.0}'


def test_reordered_header_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x;y\n1;2\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text("y;x\n3;4\n", encoding="utf-8")
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType())])
    with pytest.raises(Exception):
        csv_scan(spark, str(tmp_path), schema=schema).collect()


def test_csv_inference_reports_positions(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a;b;c\n1;x;2021-01-02\n", encoding="utf-8")
    from boletim.sources.csv import csv_infer_schema
    rows = [tuple(r) for r in csv_infer_schema(spark, str(tmp_path)).orderBy("position").collect()]
    assert rows == [(1, "a", "int"), (2, "b", "string"), (3, "c", "date")]
    assert os.path.exists(tmp_path / "a.csv")
