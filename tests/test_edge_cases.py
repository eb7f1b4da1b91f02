"""Edge cases of dates, rates, empty inputs, stores and ANSI mode."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from boletim.functions.dates import report_date, week_start
from boletim.functions.rates import bounded_decimal, exact_rate
from boletim.plans import indicators, publish, reports
from boletim.schema import PANEL_COLUMNS
from boletim.sinks.tables import write_managed_table
from boletim.storage import fresh_database

PANEL_SCHEMA = ("regiao string, estado string, municipio string, coduf int, codmun bigint, codRegiaoSaude bigint, "
                "nomeRegiaoSaude string, data string, semanaEpi int, populacaoTCU2019 bigint, "
                "casosAcumulado bigint, casosNovos bigint, obitosAcumulado bigint, obitosNovos bigint, "
                "Recuperadosnovos bigint, emAcompanhamentoNovos bigint, interior_metropolitana int, "
                "arquivo string, publicado_em timestamp")


def panel_of(spark, rows):
    base = dict.fromkeys(PANEL_COLUMNS)
    base.update(arquivo="f.csv", publicado_em=dt.datetime(2021, 1, 1), data="2021-01-01")
    return spark.createDataFrame([{**base, **r} for r in rows], PANEL_SCHEMA)


def test_report_date_forms(spark):
    texts = ["2021-01-02", "2021-01-02 23:59:00", " 2021-01-02 ", "2021-01-02T10:00", "bad", "02/01/2021",
             "", "n/d", "2021-02-30", "0000-00-00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(report_date("t").alias("d")).collect()]
    day = dt.date(2021, 1, 2)
    assert got == [day, day, day, day] + [None] * 7


def test_week_starts_on_sunday(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 2),), (dt.date(2021, 1, 3),)], "d date")
    assert [r.w for r in df.select(week_start("d").alias("w")).collect()] == [dt.date(2020, 12, 27),
                                                                              dt.date(2021, 1, 3)]


@pytest.mark.parametrize("num,den,per,expected", [
    (1, 400, 100, "0.3"), (-1, 400, 100, "-0.3"), (1, -400, 100, "-0.3"), (3, 800, 100, "0.4"),
    (1, 3, 100, "33.3"), (2, 3, 100, "66.7"), (0, 5, 100, "0.0"),
    (9_000_000_000_000_000_000 // 1000 * 1000, 3_000_000_000_000_000_000, 100, "300.0"),
])
def test_exact_rate_rounds_half_away_from_zero(spark, num, den, per, expected):
    df = spark.createDataFrame([(num, den)], "n bigint, d bigint")
    assert df.select(exact_rate("n", "d", per).alias("r")).first().r == decimal.Decimal(expected)


def test_rate_is_null_for_zero_or_null_denominator(spark):
    df = spark.createDataFrame([(1, 0), (None, 5), (5, None)], "n bigint, d bigint")
    assert [r.r for r in df.select(exact_rate("n", "d", 100).alias("r")).collect()] == [None] * 3


def test_decimal_bound(spark):
    df = spark.createDataFrame([(999994, 100), (999995, 100), (-999995, 100)], "n bigint, d bigint")
    got = [r.r for r in df.select(bounded_decimal(exact_rate("n", "d", 1, 2), 5, 1).alias("r")).collect()]
    assert got == [decimal.Decimal("9999.9"), None, None]


def test_empty_panel_gives_no_rows(spark):
    empty = panel_of(spark, []).limit(0)
    assert indicators.headline_indicators(empty).count() == 0
    assert indicators.incidence(empty).count() == 0
    assert reports.regional_summary(empty).count() == 0
    assert indicators.latest_snapshot(empty).count() == 0


def test_all_null_measure_gives_one_null_row(spark):
    panel = panel_of(spark, [{"casosAcumulado": 5}, {"casosAcumulado": 7}])
    row = indicators.recovered_cases(panel).collect()
    assert len(row) == 1 and row[0].Casos_Recuperados is None
    msgs = {r.topic: r.value for r in publish.death_messages(indicators.headline_indicators(panel)).collect()}
    assert msgs["topic-letalidade"] == "{}"


def test_results_do_not_depend_on_ansi_mode(spark):
    panel = panel_of(spark, [{"casosAcumulado": 50, "obitosAcumulado": 1, "populacaoTCU2019": 0},
                             {"casosAcumulado": 9_000_000_000_000_000, "obitosAcumulado": 3,
                              "populacaoTCU2019": 7}])
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for mode in ["true", "false"]:
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results.append(indicators.headline_indicators(panel).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert results[0] == results[1]


def test_partition_keys_round_trip(spark, scratch_dir):
    names = ["São João", "a/b", "d'Oeste", "", None]
    panel = panel_of(spark, [{"municipio": n, "codmun": i + 1} for i, n in enumerate(names)])
    db = fresh_database("edge")
    stored = publish.store_panel(panel, f"{db}.municipio", f"{scratch_dir}/municipio")
    got = {r.codmun: r.municipio for r in stored.collect()}
    assert got == {1: "São João", 2: "a/b", 3: "d'Oeste", 4: None, 5: None}


def test_text_table_keeps_null_rows(spark, scratch_dir):
    db = fresh_database("edge")
    df = spark.createDataFrame([(None,), ("",), ("x",)], "v string")
    write_managed_table(df, f"{db}.t", format="csv")
    got = sorted([r.v for r in spark.table(f"{db}.t").collect()], key=lambda v: (v is not None, v or ""))
    assert got == [None, "", "x"]


def test_second_write_fails_without_overwrite(spark, scratch_dir):
    db = fresh_database("edge")
    df = spark.createDataFrame([(1,)], "v int")
    write_managed_table(df, f"{db}.t")
    with pytest.raises(Exception):
        write_managed_table(df, f"{db}.t")
    write_managed_table(df, f"{db}.t", mode="overwrite")
    assert spark.table(f"{db}.t").count() == 1




@pytest.mark.parametrize("precision", [4, 5, 18])
def test_fast_and_wide_rate_paths_agree(spark, precision):
    import random
    from boletim.functions.rates import scaled_ratio
    rng = random.Random(precision)
    rows = [(rng.randint(-10 ** 7, 10 ** 9), rng.choice([0, 1, 3, 7, 400, rng.randint(-10 ** 6, 10 ** 8)]))
            for _ in range(3000)]
    rows += [(4 * 10 ** 18, 3), (-(9 * 10 ** 18), 7), (10 ** 12, 10 ** 18 + 1), (1, 400), (-1, 400), (999995, 100)]
    df = spark.createDataFrame(rows, "n bigint, d bigint")
    got = df.select(scaled_ratio("n", "d", 100_000, precision).alias("f"),
                    bounded_decimal(exact_rate("n", "d", 100_000), precision, 1).alias("w"))
    assert got.filter(~F.col("f").eqNullSafe(F.col("w"))).count() == 0
