"""Forecasts of new cases that add up from municipality to state, region and nation.

Every node of the hierarchy gets a forecast of its own (``base``) from its summed history.  These do not add up,
so they are reconciled: of all forecasts that add up and are not negative, the closest to the bases by weighted
least squares.  Each municipality then moves by its state's multiplier times its weight, or to zero.  The
multipliers follow from sums over the municipalities that stay above zero.  Leaving out more of them only lowers
the multipliers, so dropping those that would fall below zero until none is left gives the exact solution.

Municipalities stay distributed; only sums per state and day, whose number is fixed, reach the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.plans.series import current_municipal, weekday_factors
from boletim.storage import shared_dir

HORIZON = 7
LEVEL_DAYS = 14
NODE = ["regiao", "estado", "codmun"]
COLUMNS = ["nivel", *NODE, "data", "base", "forecast"]


def _nivel():
    """Level of a row of grouping sets over region, state and municipality."""
    return (F.when(F.grouping("codmun") == 0, "municipio").when(F.grouping("estado") == 0, "estado")
            .when(F.grouping("regiao") == 0, "regiao").otherwise("nacional"))


def placed_reports(panel: DataFrame, states: DataFrame) -> DataFrame:
    """Current municipal reports, each under the state of its municipality's latest report and that state's region."""
    place = Window.partitionBy("codmun")
    regions = states.groupBy("estado").agg(F.min("regiao").alias("regiao"))
    rows = current_municipal(panel).select("codmun", "data", "casosNovos", F.max_by("estado", "data").over(place).alias("estado"))
    return rows.join(F.broadcast(regions), "estado", "left")


def base_forecasts(panel: DataFrame, states: DataFrame) -> DataFrame:
    """Each node's own forecast for the days after the latest municipal report.

    As for single municipalities, it is the median of the node's last two weeks, each day divided by its weekday's
    factor, times the factor of the day ahead; 0 if that is negative or nothing was reported.
    """
    factors = F.broadcast(weekday_factors(panel))  # seven rows
    reports = placed_reports(panel, states)
    sets = [[F.col(c) for c in [*NODE[:depth], "data"]] for depth in range(4)]
    daily = reports.groupingSets(sets, *NODE, "data").agg(_nivel().alias("nivel"), F.sum("casosNovos").alias("new"))
    last = F.max(F.when(F.col("new").isNotNull(), F.col("data"))).over(Window.partitionBy("nivel", *NODE))
    level = F.median(F.when(F.datediff("_last", "data") < LEVEL_DAYS, F.col("new") / F.coalesce("factor", F.lit(1.0))))
    nodes = (daily.withColumn("_last", last).withColumn("weekday", F.weekday("data")).join(factors, "weekday", "left")
             .groupBy("nivel", *NODE).agg(level.alias("level")))
    ahead = (reports.agg(F.max("data").alias("_end")).select(F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("_step"), "_end")
             .select(F.date_add("_end", F.col("_step")).alias("data")).withColumn("weekday", F.weekday("data")).join(factors, "weekday", "left"))
    base = F.greatest(F.lit(0.0), F.coalesce("level", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0)))
    return nodes.join(F.broadcast(ahead)).select("nivel", *NODE, "data", base.alias("base"))


def multipliers(day: pd.DataFrame) -> np.ndarray:
    """Each state's multiplier on one day.

    ``day`` has a row per state: ``total`` and ``weight`` sum base and weight of its municipalities above zero,
    ``own``, ``region`` and ``nation`` are the bases of the state, its region and the nation.
    """
    region = day["regiao"].fillna("").to_numpy()
    above = [(np.eye(len(day)), day["own"]), (region[:, None] == region, day["region"]), (np.ones((len(day),) * 2), day["nation"])]
    left, right = np.eye(len(day)), np.zeros(len(day))
    for members, base in above:
        base = base.to_numpy()
        share = members / (1 + base)[:, None]
        left += share * day["weight"].to_numpy()
        right += base / (1 + base) - share @ day["total"].to_numpy()
    return np.linalg.solve(left, right)


def reconcile(bases: DataFrame) -> DataFrame:
    """Add ``forecast``: none negative, each node the sum of those below it, closest to ``base``.

    The distance is the sum of ``(forecast - base)^2 / (1 + base)`` over all nodes of a day.
    """
    spark = bases.sparkSession
    shared_dir(spark)
    bases = bases.checkpoint()
    places = bases.filter("nivel = 'municipio'").drop("nivel")
    upper = bases.filter("nivel <> 'municipio'").toPandas()     # one row per state, region or nation and day
    upper[["regiao", "estado"]] = upper[["regiao", "estado"]].fillna("")
    own, region, nation = (upper[upper["nivel"] == n].rename(columns={"base": name})[[*keys, name]] for n, keys, name in [
        ("estado", ["data", "regiao", "estado"], "own"), ("regiao", ["data", "regiao"], "region"), ("nacional", ["data"], "nation")])
    states = own.merge(region, on=["data", "regiao"]).merge(nation, on="data").assign(multiplier=0.0)
    keys, above = ["data", "regiao", "estado"], None
    while True:
        known = spark.createDataFrame(states[[*keys, "multiplier"]], "data date, regiao string, estado string, multiplier double")
        same = [F.coalesce(places[k], F.lit("")) == known[k] if k != "data" else places[k] == known[k] for k in keys]
        moved = places.join(F.broadcast(known), same).select(
            *[places[c] for c in places.columns], (F.col("base") + F.col("multiplier") * (1 + F.col("base"))).alias("forecast"))
        stays = F.col("forecast") >= 0
        sums = moved.groupBy("data", F.coalesce("regiao", F.lit("")).alias("regiao"), F.coalesce("estado", F.lit("")).alias("estado")).agg(
            F.sum(F.when(stays, F.col("base")).otherwise(0.0)).alias("total"), F.count_if(stays).alias("places")).toPandas()
        if not len(sums) or above is not None and sums["places"].sum() >= above:
            break
        above = sums["places"].sum()
        states = states.drop(columns=["total", "places", "weight"], errors="ignore").merge(sums, on=keys)
        states["weight"] = states["total"] + states["places"]
        for _, rows in states.groupby("data"):
            states.loc[rows.index, "multiplier"] = multipliers(rows)
    moved = moved.withColumn("forecast", F.greatest(F.lit(0.0), F.col("forecast")))
    sets = [[F.col(c) for c in [*NODE[:depth], "data"]] for depth in range(3)]
    sums = moved.groupingSets(sets, *NODE, "data").agg(_nivel().alias("nivel"), F.sum("forecast").alias("forecast"))
    nodes = bases.filter("nivel <> 'municipio'").alias("b").join(
        sums.alias("s"), F.expr("b.nivel = s.nivel AND b.data = s.data AND b.regiao <=> s.regiao AND b.estado <=> s.estado"))
    return moved.withColumn("nivel", F.lit("municipio")).select(*COLUMNS).unionByName(nodes.select("b.*", "s.forecast").select(*COLUMNS))


def coherent_cases_forecast(panel: DataFrame, states: DataFrame) -> DataFrame:
    """New cases of the next seven days for every municipality, state, region and the nation, adding up."""
    return reconcile(base_forecasts(panel, states))
