"""Approximate counts and percentiles stay within their stated error."""

import math

from pyspark.sql import functions as F

from boletim import jobs
from boletim.functions.rates import double_ratio
from boletim.operators.revisions import latest_per_place, municipal
from boletim.sources.tables import read_table
from tests.conftest import data_root


def test_distinct_places_within_five_percent(spark):
    src = f"{data_root()}/sf0.01"
    got = {r.estado: r.places_estimate for r in jobs.approx_distinct_places_per_state(spark, src).collect()}
    exact = {r.estado: r.n for r in read_table(spark, src, "painel").filter("codmun is not null")
             .groupBy("estado").agg(F.countDistinct("codmun").alias("n")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] >= 1 and abs(got[k] - n) <= 0.05 * n


def test_daily_places_within_five_percent(spark):
    src = f"{data_root()}/odd"
    got = {r.data: r.places_estimate for r in jobs.approx_daily_reporting_places(spark, src).collect()}
    from boletim.functions.dates import report_date
    exact = {r.d: r.n for r in read_table(spark, src, "painel").filter("codmun is not null")
             .select(report_date("data").alias("d"), "codmun").filter("d is not null")
             .groupBy("d").agg(F.countDistinct("codmun").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_percentiles_rank_within_one_percent(spark):
    src = f"{data_root()}/odd"
    got = {r.regiao: r for r in jobs.approx_incidence_percentiles(spark, src).collect()}
    estados = read_table(spark, src, "estados").select("estado", F.col("regiao").alias("r"))
    latest = latest_per_place(municipal(read_table(spark, src, "painel")))
    vals = (latest.join(estados, "estado", "left")
            .select("r", double_ratio("casosAcumulado", "populacaoTCU2019", 100_000).alias("i"))
            .filter("i is not null").groupBy("r").agg(F.sort_array(F.collect_list("i")).alias("v")).collect())
    for row in vals:
        v, n = row.v, len(row.v)
        g = got[row.r]
        assert g.n == n
        for q, est in [(0.5, g.p50), (0.9, g.p90), (0.99, g.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
