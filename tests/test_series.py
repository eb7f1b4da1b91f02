"""Series analytics against brute-force computations on small made-up panels."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from boletim.plans import series
from boletim.plans.series import isotonic_fit
from boletim.sources.tables import read_table
from tests.conftest import data_root
from tests.test_edge_cases import panel_of


def brute_isotonic(x):
    """y_i = max over j <= i of min over k >= i of mean(x[j..k]) (the min-max formula)."""
    n = len(x)
    return np.array([max(min(np.mean(x[j:k + 1]) for k in range(i, n)) for j in range(i + 1)) for i in range(n)])


@pytest.mark.parametrize("seed", range(20))
def test_isotonic_fit_matches_min_max_formula(seed):
    rng = random.Random(seed)
    x = np.array([rng.randint(-20, 60) for _ in range(rng.randint(1, 12))], dtype=float)
    assert np.allclose(isotonic_fit(x), brute_isotonic(x))


def series_panel(spark, codmun, values, start=dt.date(2021, 1, 1), field="casosAcumulado", extra=None):
    rows = []
    for i, v in enumerate(values):
        if v is None and field != "casosAcumulado":
            continue
        day = start + dt.timedelta(days=i)
        row = {"codmun": codmun, "estado": "XX", "data": day.isoformat(), field: v,
               "publicado_em": dt.datetime.combine(day, dt.time(20))}
        row.update((extra or {}).get(i, {}))
        rows.append(row)
    return panel_of(spark, rows)


def test_monotone_repair_keeps_sum_and_order(spark):
    xs = [1, 5, 3, 8, 7, 7, 2, 10]
    out = series.cumulative_monotone_repair(series_panel(spark, 1, xs)).orderBy("data").toPandas()
    assert list(out["casosAcumulado"]) == xs
    assert np.allclose(out["repaired"], brute_isotonic(np.array(xs, float)))
    assert (np.diff(out["repaired"]) >= -1e-9).all()
    assert abs(out["repaired"].sum() - sum(xs)) < 1e-9


def test_gap_fill_carries_cumulative_counts(spark):
    base = series_panel(spark, 7, [10, 12, None, None, 20], field="casosAcumulado")
    panel = base.filter("casosAcumulado is not null")
    out = series.panel_gap_fill(panel).orderBy("data").collect()
    assert [r.casosAcumulado for r in out] == [10, 12, 12, 12, 20]
    assert [r.filled for r in out] == [False, False, True, True, False]
    assert [r.casosNovos for r in out][2:4] == [0, 0]


def test_moving_average_matches_pandas(spark):
    rng = random.Random(3)
    values = [rng.randint(0, 30) for _ in range(40)]
    days = [d for d in range(40) if rng.random() > 0.25]
    rows = [{"codmun": 5, "estado": "XX", "data": (dt.date(2021, 1, 1) + dt.timedelta(days=d)).isoformat(),
             "casosNovos": values[d], "obitosNovos": values[d] // 3} for d in days]
    got = series.moving_average_7d(panel_of(spark, rows)).orderBy("data").toPandas()
    frame = pd.DataFrame({"day": pd.to_datetime([r["data"] for r in rows]),
                          "v": [r["casosNovos"] for r in rows]}).set_index("day")
    want = frame["v"].rolling("7D").mean().to_numpy()
    assert np.allclose(got["media_casos_7d"].to_numpy(), want)


def test_latest_revision_wins(spark):
    rows = [{"codmun": 1, "estado": "XX", "data": "2021-01-01", "casosAcumulado": 5,
             "publicado_em": dt.datetime(2021, 1, 2)},
            {"codmun": 1, "estado": "XX", "data": "2021-01-01 00:00:00", "casosAcumulado": 6,
             "publicado_em": dt.datetime(2021, 2, 2), "arquivo": "painel_retificacao_1.csv"},
            {"codmun": 1, "estado": "XX", "data": "01/01/2021", "casosAcumulado": 99}]
    out = series.panel_current_revision(panel_of(spark, rows)).collect()
    assert len(out) == 1 and out[0].casosAcumulado == 6


def test_forecast_follows_the_week(spark):
    week = [10, 20, 30, 40, 50, 60, 5]
    out = series.new_cases_forecast(series_panel(spark, 9, week * 6, field="casosNovos")).orderBy("horizon").toPandas()
    assert out["forecast_casos"].tolist() == pytest.approx(week)


def test_forecast_beats_the_last_weeks_mean_on_held_out_days(spark):
    panel = read_table(spark, f"{data_root()}/sf0.01", "painel").filter("codmun is not null")
    wrong = {"forecast": [], "flat": []}
    for cut in ["2020-09-15", "2021-01-15", "2021-05-20"]:
        past = panel.filter(F.col("data") <= cut)
        current = series.panel_current_revision(panel).select("codmun", "data", "casosNovos").dropna().toPandas()
        truth = current.set_index(["codmun", "data"])["casosNovos"]
        fc = series.new_cases_forecast(past).toPandas()
        for place, rows in fc.groupby("codmun"):
            last = rows["last_report"].iloc[0]
            week = [v for i in range(7) if (v := truth.get((place, last - dt.timedelta(days=i)))) is not None]
            for r in rows.itertuples():
                if (actual := truth.get((place, r.data))) is not None:
                    wrong["forecast"].append(abs(actual - r.forecast_casos))
                    wrong["flat"].append(abs(actual - np.mean(week)))
    assert np.mean(wrong["forecast"]) < 0.95 * np.mean(wrong["flat"])


def test_anomalies_flag_dumps_zero_runs_and_negatives(spark):
    values = [5] * 30 + [400] + [5] * 5 + [0] * 9 + [-3] + [5] * 3
    panel = series_panel(spark, 4, values, field="casosNovos")
    out = series.reporting_anomaly_detection(panel).toPandas()
    start = dt.date(2021, 1, 1)
    kinds = {(k, (d - start).days) for k, d in zip(out["anomaly"], out["data"])}
    assert ("backlog_dump", 30) in kinds
    assert {("zero_run", d) for d in range(36, 45)} <= kinds
    assert ("negative_count", 45) in kinds
    assert not any(k == "backlog_dump" and d != 30 for k, d in kinds)


def test_steady_runs_are_the_cheapest_split():
    r = np.random.default_rng(4)
    for n in [1, 2, 3, 9, 10, 11]:
        for x in (r.integers(-3, 40, n), np.repeat([5, 90, 4], n)[:n], np.full(n, 7)):
            penalty = 3 * np.log(n) * (np.diff(x)**2).mean() / 2 if n > 1 else 0
            splits = [[0, *[k for k in range(1, n) if cut >> k - 1 & 1], n] for cut in range(2 ** (n - 1))]
            costs = [sum(((x[a:b] - x[a:b].mean())**2).sum() + penalty for a, b in zip(s, s[1:])) for s in splits]
            edges, cost = series.steady_runs(x)
            assert abs(cost - min(costs)) < 1e-6
            assert len(edges) == min(len(s) for s, c in zip(splits, costs) if c < min(costs) + 1e-9)
            assert abs(costs[splits.index(edges)] - cost) < 1e-6


def test_level_shifts_cover_every_value(spark):
    from boletim import jobs
    source = f"{data_root()}/odd"
    runs = jobs.series_level_shifts(spark, source).toPandas()
    reports = jobs.panel_current_revision(spark, source).filter("codmun IS NOT NULL AND casosNovos IS NOT NULL").toPandas()
    assert runs.groupby("codmun").reports.sum().to_dict() == reports.groupby("codmun").size().to_dict()
    assert not runs.duplicated(["codmun", "segment"]).any()
    total = (runs.reports * runs.mean_new).groupby(runs.codmun).sum()
    assert np.allclose(total, reports.groupby("codmun").casosNovos.sum().reindex(total.index))
