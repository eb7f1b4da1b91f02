"""Reconciled forecasts add up, are not negative and are the closest such to the bases."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from boletim.plans import hierarchy, series
from boletim.sources.tables import read_table
from tests.conftest import data_root

DAY = dt.date(2021, 7, 1)
BASES = "nivel string, regiao string, estado string, codmun long, data date, base double"


def assert_closest(frame):
    """The conditions that only the least sum of weighted squares meets, for every day."""
    frame = frame.assign(pull=(frame["forecast"] - frame["base"]) / (1 + frame["base"]))
    frame[["regiao", "estado"]] = frame[["regiao", "estado"]].fillna("")
    places = frame[frame["nivel"] == "municipio"]
    slope = places.set_index(["data", "regiao", "estado"])
    total = slope["pull"].copy()
    for nivel, keys in [("estado", ["data", "regiao", "estado"]), ("regiao", ["data", "regiao"]), ("nacional", ["data"])]:
        nodes = frame[frame["nivel"] == nivel].set_index(keys)
        sums = places.groupby(keys)["forecast"].sum()
        assert len(nodes) == len(sums)
        assert np.allclose(nodes["forecast"].sort_index(), sums.sort_index())
        total += places[keys].merge(nodes["pull"].reset_index(), on=keys, how="left")["pull"].to_numpy()
    assert (places["forecast"] >= 0).all() and np.isfinite(frame["forecast"]).all()
    assert (total > -1e-7).all()                                        # no place would gain by a higher forecast
    assert np.allclose(total[slope["forecast"] > 0], 0, atol=1e-7)      # nor, unless it is at zero, by a lower one


def test_places_fall_to_zero_rather_than_below(spark):
    rows = [("municipio", "N", "AA", 1, DAY, 0.0), ("municipio", "N", "AA", 2, DAY, 0.2), ("municipio", "N", "AA", 3, DAY, 90.0),
            ("municipio", "N", "BB", 4, DAY, 5.0), ("municipio", None, None, 5, DAY, 1.0), ("municipio", None, "ZZ", 6, DAY, 0.0),
            ("estado", "N", "AA", None, DAY, 10.0), ("estado", "N", "BB", None, DAY, 0.0), ("estado", None, None, None, DAY, 3.0),
            ("estado", None, "ZZ", None, DAY, 0.0), ("regiao", "N", None, None, DAY, 12.0), ("regiao", None, None, None, DAY, 2.0),
            ("nacional", None, None, None, DAY, 8.0)]
    out = hierarchy.reconcile(spark.createDataFrame(rows, BASES)).toPandas()
    assert len(out) == len(rows)
    assert (out["forecast"] == 0).sum() >= 2
    assert_closest(out)


def test_bases_that_add_up_stay(spark):
    rows = [("municipio", "N", "AA", 1, DAY, 4.0), ("municipio", "N", "AA", 2, DAY, 0.0), ("estado", "N", "AA", None, DAY, 4.0),
            ("regiao", "N", None, None, DAY, 4.0), ("nacional", None, None, None, DAY, 4.0)]
    out = hierarchy.reconcile(spark.createDataFrame(rows, BASES)).toPandas()
    assert np.allclose(out["forecast"], out["base"])


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_whole_panel(spark, scale):
    panel, states = (read_table(spark, f"{data_root()}/{scale}", t) for t in ("painel", "estados"))
    out = hierarchy.coherent_cases_forecast(panel, states).toPandas()
    current = series.current_municipal(panel).agg(F.countDistinct("codmun"), F.max("data")).first()
    assert (out["nivel"] == "municipio").sum() == 7 * current[0]
    assert sorted(out["data"].unique()) == [current[1] + dt.timedelta(days=i) for i in range(1, 8)]
    assert not out.duplicated(["nivel", "regiao", "estado", "codmun", "data"]).any()
    assert_closest(out)


def test_empty_panel(spark):
    panel, states = (read_table(spark, f"{data_root()}/sf0.001", t) for t in ("painel", "estados"))
    assert hierarchy.coherent_cases_forecast(panel.limit(0), states).count() == 0


def test_municipal_forecasts_beat_the_last_weeks_mean(spark):
    panel, states = (read_table(spark, f"{data_root()}/sf0.01", t) for t in ("painel", "estados"))
    truth = series.current_municipal(panel).select("codmun", "data", "casosNovos").dropna().toPandas()
    wrong = []
    for cut in ["2020-09-15", "2021-01-15", "2021-05-20"]:
        found = hierarchy.coherent_cases_forecast(panel.filter(F.col("data") <= cut), states).filter("nivel = 'municipio'").toPandas()
        end = found["data"].min()
        week = truth[(truth["data"] < end) & (truth["data"] >= end - dt.timedelta(days=7))].groupby("codmun")["casosNovos"].mean()
        both = found.merge(truth, on=["codmun", "data"]).merge(week.rename("flat").reset_index(), on="codmun")
        wrong.append(both.assign(f=(both["forecast"] - both["casosNovos"]).abs(), w=(both["flat"] - both["casosNovos"]).abs())[["f", "w"]])
    wrong = np.concatenate([w.to_numpy() for w in wrong]).mean(axis=0)
    assert wrong[0] < 0.95 * wrong[1], wrong
