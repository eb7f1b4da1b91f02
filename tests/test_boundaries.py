"""Bucket and selection boundaries on small made-up panels."""

import datetime as dt

from pyspark.sql import functions as F

from boletim.plans import indicators
from tests.test_edge_cases import panel_of


def test_latest_snapshot_of_a_municipal_selection(spark):
    rows = [
        {"codmun": 1, "estado": "AA", "data": "2021-01-01", "casosAcumulado": 10, "populacaoTCU2019": 1000},
        {"codmun": 1, "estado": "AA", "data": "2021-01-02", "casosAcumulado": 12, "populacaoTCU2019": 1000,
         "publicado_em": dt.datetime(2021, 1, 3)},
        {"codmun": 1, "estado": "AA", "data": "2021-01-02", "casosAcumulado": 13, "populacaoTCU2019": 1000,
         "publicado_em": dt.datetime(2021, 1, 9)},
        {"codmun": 2, "estado": "AA", "data": "2021-01-01", "casosAcumulado": 50, "populacaoTCU2019": 1000},
        {"codmun": 3, "estado": "BB", "data": "2021-01-02", "casosAcumulado": 7, "populacaoTCU2019": 0},
    ]
    got = indicators.latest_snapshot(panel_of(spark, rows), where=F.col("codmun").isNotNull()).collect()
    by_place = {r.codmun: r for r in got}
    assert set(by_place) == {1, 3}                     # place 2 has no report on the last date
    assert by_place[1].Casos_Acumulados == 13          # the later publication wins
    assert str(by_place[1].Incidencia) == "1300.0"     # decimal(18,1) keeps rates above the dashboard bound
    assert by_place[3].Incidencia is None              # zero population


def test_week_over_week_growth(spark):
    from boletim.plans import aggregates
    # Sunday 2021-01-03 starts a week; 2021-01-09 is its Saturday
    rows = [
        {"codmun": 1, "estado": "AA", "data": "2021-01-02", "casosNovos": 0},   # week of 2020-12-27
        {"codmun": 1, "estado": "AA", "data": "2021-01-03", "casosNovos": 4},   # week of 2021-01-03
        {"codmun": 2, "estado": "AA", "data": "2021-01-09", "casosNovos": 6},
        {"codmun": 1, "estado": "AA", "data": "2021-01-10", "casosNovos": 15},  # week of 2021-01-10
        {"codmun": 1, "estado": "AA", "data": "2021-01-24", "casosNovos": 5},   # previous week has no rows
    ]
    got = {r.week_start: (r.casos, r.casos_prev, r.growth)
           for r in aggregates.week_over_week_growth(panel_of(spark, rows)).collect()}
    assert got[dt.date(2020, 12, 27)] == (0, None, None)
    assert got[dt.date(2021, 1, 3)] == (10, 0, None)          # previous week sums to 0
    assert got[dt.date(2021, 1, 10)] == (15, 10, 0.5)
    assert got[dt.date(2021, 1, 24)] == (5, None, None)
