"""Per-place series analytics over the current panel.

All steps here run on the current panel, which holds at most one report per
place and day.  One shuffle by place and day resolves revisions, a second one
by place serves all windows of a query; a place's series is bounded by the
number of report days however large the panel grows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


from boletim.operators.revisions import (
    PLACE_KEYS, current_panel, has_place, municipal, place_window, with_place, with_report_date,
)

CURRENT_COLUMNS = ["grain", "codmun", "estado", "regiao", "municipio", "data", "populacaoTCU2019",
                   "casosAcumulado", "casosNovos", "obitosAcumulado", "obitosNovos",
                   "Recuperadosnovos", "emAcompanhamentoNovos", "arquivo", "publicado_em"]


def panel_current_revision(panel: DataFrame) -> DataFrame:
    """One row per place and report date: the latest revision, data as a date."""
    return current_panel(panel).select(*CURRENT_COLUMNS)


def current_municipal(panel: DataFrame) -> DataFrame:
    """Current municipal reports, still partitioned by place."""
    return municipal(current_panel(panel))


def _by_date() -> Window:
    return place_window().orderBy(F.col("data").asc())


def peak_day_per_place(panel: DataFrame) -> DataFrame:
    """Each municipality's largest new-case count and the earliest day it was reached."""
    rows = current_municipal(panel)
    w = place_window().orderBy(F.col("casosNovos").desc_nulls_last(), F.col("data").asc())
    ranked = (rows.withColumn("reports", F.count(F.lit(1)).over(place_window()))
              .withColumn("_rn", F.row_number().over(w)))
    return (ranked.filter((F.col("_rn") == 1) & F.col("casosNovos").isNotNull())
            .select("codmun", F.col("data").alias("peak_day"), F.col("casosNovos").alias("peak_new"),
                    "reports"))


def first_report_per_place(panel: DataFrame) -> DataFrame:
    """Each municipality's first report, first date with a case and first date with a death."""
    rows = current_municipal(panel)
    firsts = rows.groupBy(*PLACE_KEYS).agg(
        F.min("data").alias("first_report"),
        F.min(F.when(F.col("casosAcumulado") > 0, F.col("data"))).alias("first_case"),
        F.min(F.when(F.col("obitosAcumulado") > 0, F.col("data"))).alias("first_death"))
    return firsts.select("codmun", "first_report", "first_case", "first_death")


def panel_gap_fill(panel: DataFrame) -> DataFrame:
    """Each municipal series completed to one row per day between its first and last report.

    A day without a report carries the cumulative counts of the latest
    earlier report, with new counts 0 and ``filled`` true.  Each report
    expands to the days up to its successor, so no join or extra shuffle is
    needed.
    """
    rows = current_municipal(panel)
    following = F.lead("data").over(_by_date())
    last_day = F.coalesce(F.date_sub(following, 1), F.col("data"))
    expanded = (rows.withColumn("_last", last_day)
                .select("codmun", "casosAcumulado", "obitosAcumulado", "casosNovos", "obitosNovos",
                        F.posexplode(F.sequence(F.col("data"), F.col("_last"))).alias("_pos", "day")))
    filled = F.col("_pos") > 0
    return expanded.select(
        "codmun", F.col("day").alias("data"), "casosAcumulado", "obitosAcumulado",
        F.when(filled, F.lit(0).cast("bigint")).otherwise(F.col("casosNovos")).alias("casosNovos"),
        F.when(filled, F.lit(0).cast("bigint")).otherwise(F.col("obitosNovos")).alias("obitosNovos"),
        filled.alias("filled"))


def moving_average_7d(panel: DataFrame) -> DataFrame:
    """Seven-day trailing mean of new cases and deaths for every current municipal report."""
    rows = current_municipal(panel)
    w = place_window().orderBy(F.unix_date(F.col("data"))).rangeBetween(-6, 0)
    return rows.select(
        "codmun", "data",
        F.avg("casosNovos").over(w).alias("media_casos_7d"),
        F.avg("obitosNovos").over(w).alias("media_obitos_7d"),
        F.count("casosNovos").over(w).cast("int").alias("n_casos"))


def cumulative_decrease_report(panel: DataFrame) -> DataFrame:
    """Municipal reports whose cumulative cases or deaths fell below the previous report's."""
    rows = current_municipal(panel)
    w = _by_date()
    prev = (rows.withColumn("prev_data", F.lag("data").over(w))
            .withColumn("casos_prev", F.lag("casosAcumulado").over(w))
            .withColumn("obitos_prev", F.lag("obitosAcumulado").over(w)))
    fell = (F.coalesce(F.col("casosAcumulado") < F.col("casos_prev"), F.lit(False))
            | F.coalesce(F.col("obitosAcumulado") < F.col("obitos_prev"), F.lit(False)))
    return (prev.filter(F.col("prev_data").isNotNull() & fell)
            .select("codmun", "data", "prev_data", "casos_prev", F.col("casosAcumulado").alias("casos"),
                    "obitos_prev", F.col("obitosAcumulado").alias("obitos")))


def cumulative_consistency(panel: DataFrame) -> DataFrame:
    """Reports whose cumulative count is not the previous cumulative plus the new count."""
    w = _by_date()
    rows = (current_municipal(panel)
            .withColumn("_first", F.lag("data").over(w).isNull())
            .withColumn("_prev_casos", F.lag("casosAcumulado").over(w))
            .withColumn("_prev_obitos", F.lag("obitosAcumulado").over(w)))
    checks = []
    for measure, cum, new in [("casos", "casosAcumulado", "casosNovos"),
                              ("obitos", "obitosAcumulado", "obitosNovos")]:
        prev_cum = F.col(f"_prev_{measure}")
        expected = F.when(F.col("_first"), F.col(new)).otherwise(F.try_add(prev_cum, F.col(new)))
        checks.append(F.struct(F.lit(measure).alias("measure"), expected.alias("expected"),
                               F.col(cum).alias("actual")))
    exploded = rows.select("codmun", "data", F.explode(F.array(*checks)).alias("c")).select(
        "codmun", "data", "c.measure", "c.expected", "c.actual")
    return (exploded.filter(F.col("expected").isNotNull() & F.col("actual").isNotNull()
                            & (F.col("expected") != F.col("actual")))
            .withColumn("diff", F.try_subtract(F.col("actual"), F.col("expected"))))


def isotonic_fit(values: np.ndarray) -> np.ndarray:
    """Closest non-decreasing sequence in least squares (pool adjacent violators)."""
    means: list[float] = []
    weights: list[int] = []
    for v in values.astype(float):
        means.append(v)
        weights.append(1)
        while len(means) > 1 and means[-2] > means[-1]:
            w = weights[-2] + weights[-1]
            m = (means[-2] * weights[-2] + means[-1] * weights[-1]) / w
            means[-2:] = [m]
            weights[-2:] = [w]
    return np.repeat(np.array(means), np.array(weights, dtype=int)) if means else np.array([], float)


def _repair_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("data")
    repaired = isotonic_fit(pdf["casosAcumulado"].to_numpy())
    return pd.DataFrame({"codmun": pdf["codmun"].to_numpy(), "data": pdf["data"].to_numpy(),
                         "casosAcumulado": pdf["casosAcumulado"].to_numpy(), "repaired": repaired})


def cumulative_monotone_repair(panel: DataFrame) -> DataFrame:
    """Each municipality's cumulative cases repaired into the closest non-decreasing series.

    Isotonic regression has no relational form, so each place's series (at
    most one value per day) is fitted in one pandas call.
    """
    rows = (current_municipal(panel).filter(F.col("casosAcumulado").isNotNull())
            .select(*PLACE_KEYS, "data", "casosAcumulado"))
    return rows.groupBy(*PLACE_KEYS).applyInPandas(
        _repair_group, "codmun bigint, data date, casosAcumulado bigint, repaired double")


def weekday_factors(panel: DataFrame) -> DataFrame:
    """How new municipal cases of each weekday compare with the average day, as ``weekday, factor`` (seven rows)."""
    days = with_report_date(municipal(panel)).select(F.weekday("data").alias("weekday"), "casosNovos").dropna()
    means = days.groupBy("weekday").agg(F.avg("casosNovos").alias("mean"))
    every = F.avg("mean").over(Window.partitionBy(F.lit(1)))
    return means.select("weekday", F.when((F.col("mean") > 0) & (every > 0), F.col("mean") / every).otherwise(1.0).alias("factor"))


def new_cases_forecast(panel: DataFrame, horizon: int = 7, level_days: int = 14) -> DataFrame:
    """Next ``horizon`` days of new cases per municipality from its reported history.

    Reporting follows the week, so counts are first divided by the weekday's factor.  The level
    is their median over the last ``level_days`` days of the place's series, which backlog dumps
    and corrections hardly move; each forecast is the level times the factor of its weekday,
    at least 0.
    """
    factors = F.broadcast(weekday_factors(panel))  # seven rows
    rows = current_municipal(panel).filter(F.col("casosNovos").isNotNull())
    recent = rows.withColumn("_last", F.max("data").over(place_window())).filter(
        F.datediff(F.col("_last"), F.col("data")) < level_days)
    levels = (recent.withColumn("weekday", F.weekday("data")).join(factors, "weekday", "left")
              .groupBy(*PLACE_KEYS).agg(F.max("data").alias("last_report"),
                                        F.median(F.col("casosNovos") / F.coalesce("factor", F.lit(1.0))).alias("level")))
    steps = levels.select("codmun", "last_report", "level", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    steps = steps.withColumn("data", F.date_add("last_report", F.col("horizon"))).withColumn("weekday", F.weekday("data"))
    return steps.join(factors, "weekday", "left").select(
        "codmun", "data", "horizon", F.greatest(F.lit(0.0), F.col("level") * F.coalesce("factor", F.lit(1.0))).alias("forecast_casos"),
        "level", "last_report")


def steady_runs(values: np.ndarray) -> tuple[list[int], float]:
    """Where the runs of the cheapest split begin and end, and its cost.

    A run costs its squared differences from its mean plus a penalty of 3 ln(n) times the noise, which
    is half the mean squared difference of neighbours.  Of equal splits the one with fewer runs wins.
    """
    n, x = len(values), values.astype(float) - np.round(values.mean())  # smaller numbers keep squares exact
    penalty = 3 * np.log(n) * (np.diff(x)**2).mean() / 2 if n > 1 else 0.0
    if not penalty:  # all values are equal
        return [0, n], 0.0
    total, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    cost, runs, back = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        start = np.arange(end)
        spread = squares[end] - squares[:end] - (total[end] - total[:end])**2 / (end - start)
        every = cost[:end] + np.maximum(spread, 0) + penalty
        near = np.flatnonzero(every <= every.min() * (1 + 1e-12))
        best = near[runs[near].argmin()]
        cost[end], runs[end], back[end] = every[best], runs[best] + 1, best
    edges = [n]
    while edges[-1]:
        edges.append(int(back[edges[-1]]))
    return edges[::-1], float(cost[n])


def _level_runs(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("data")
    days, values = pdf["data"].to_numpy(), pdf["casosNovos"].to_numpy()
    edges, cost = steady_runs(values)
    return pd.DataFrame([(pdf["codmun"].iat[0], k + 1, days[a], days[b - 1], b - a, values[a:b].mean(), cost)
                         for k, (a, b) in enumerate(zip(edges, edges[1:]))],
                        columns=["codmun", "segment", "first_day", "last_day", "reports", "mean_new", "cost"])


def series_level_shifts(panel: DataFrame) -> DataFrame:
    """Each municipality's new-case series split into phases of steady level, at the least total cost.

    The best split needs dynamic programming over the whole series, so each place's values (at most
    one a day) are settled in one pandas call.
    """
    rows = current_municipal(panel).filter(F.col("casosNovos").isNotNull()).select(*PLACE_KEYS, "data", "casosNovos")
    return rows.groupBy(*PLACE_KEYS).applyInPandas(
        _level_runs, "codmun bigint, segment int, first_day date, last_day date, reports bigint, mean_new double, cost double")


def panel_revision_history(panel: DataFrame) -> DataFrame:
    """Every published version of each place-day, with the span in which it was the current one.

    For any moment, the versions valid then are the panel as published by that moment.  Repeats
    of one publication collapse in every task before the shuffle.
    """
    rows = with_place(with_report_date(panel.filter(has_place()))).filter(F.col("data").isNotNull())
    versions = rows.dropDuplicates([*PLACE_KEYS, "data", "publicado_em"])
    w = Window.partitionBy(*PLACE_KEYS, "data").orderBy("publicado_em")
    return versions.select(
        "grain", "codmun", "estado", "data", F.row_number().over(w).alias("version"), F.col("publicado_em").alias("valid_from"),
        F.lead("publicado_em").over(w).alias("valid_to"), "casosAcumulado", "casosNovos", "obitosAcumulado", "obitosNovos")


def reporting_anomaly_detection(panel: DataFrame, baseline_days: int = 28, z: float = 6.0,
                                min_count: int = 10, zero_run: int = 7,
                                active_mean: float = 1.0) -> DataFrame:
    """Municipal reports whose new counts are implausible for that place and time.

    Kinds:

    * ``backlog_dump`` -- new cases (or ``backlog_dump_deaths`` for deaths) at
      least ``min_count`` and more than ``z`` standard deviations (at least 1)
      above the mean of the previous ``baseline_days`` days of that place.
    * ``zero_run`` -- a report inside a run of at least ``zero_run``
      consecutive zero new-case reports while the place had averaged at least
      ``active_mean`` new cases a day over the preceding baseline.
    * ``negative_count`` -- negative new cases or deaths (a correction).

    One row per flagged report and kind, with the baseline it was judged on.
    """
    rows = current_municipal(panel).select(*PLACE_KEYS, "data", "casosNovos", "obitosNovos", F.unix_date("data").alias("_day"))
    # All windows share one order, so that each series is sorted and held once.
    ordered = place_window().orderBy("_day")
    base = ordered.rangeBetween(-baseline_days, -1)
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    x = F.col("casosNovos")
    df = (rows
          .withColumn("baseline_mean", F.avg(x).over(base))
          .withColumn("baseline_std", F.coalesce(F.stddev_pop(x).over(base), F.lit(0.0)))
          .withColumn("baseline_n", F.count(x).over(base))
          .withColumn("deaths_mean", F.avg("obitosNovos").over(base))
          .withColumn("deaths_std", F.coalesce(F.stddev_pop("obitosNovos").over(base), F.lit(0.0)))
          .withColumn("_rn", F.row_number().over(ordered))
          .withColumn("_last_nz", F.coalesce(F.max(F.when(x != 0, F.col("_rn"))).over(so_far), F.lit(0)))
          .withColumn("_next_nz", F.min(F.when(x != 0, F.col("_rn"))).over(ordered.rowsBetween(0, Window.unboundedFollowing)))
          .withColumn("_n", F.count(F.lit(1)).over(place_window())))
    # A run of zeros is judged by the days before it began, not by its own zeros: by the first mean known within it.
    known = (x == 0) & F.col("baseline_mean").isNotNull()
    earlier = F.max(F.when(known, F.col("_rn"))).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = known & (F.coalesce(earlier, F.lit(0)) <= F.col("_last_nz"))
    opening = F.when(F.col("_opens"), F.struct(F.col("_last_nz").alias("run"), F.col("baseline_mean").alias("mean")))
    df = (df.withColumn("_opens", opens).withColumn("_opening", F.last(opening, ignorenulls=True).over(so_far))
          .withColumn("_before", F.when(F.col("_opening.run") == F.col("_last_nz"), F.col("_opening.mean"))))
    run_length = (F.coalesce(F.col("_next_nz"), F.col("_n") + 1) - F.col("_last_nz") - 1)
    df = df.withColumn("run_length", F.when(x == 0, run_length).cast("int"))
    spread = F.greatest(F.col("baseline_std"), F.lit(1.0))
    score = (x - F.col("baseline_mean")) / spread
    d_spread = F.greatest(F.col("deaths_std"), F.lit(1.0))
    d_score = (F.col("obitosNovos") - F.col("deaths_mean")) / d_spread

    def flag(kind: str, cond: Column, value: Column) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(kind).alias("anomaly"), value.alias("score")))

    kinds = F.array(
        flag("backlog_dump", (x >= min_count) & (score > z), score),
        flag("backlog_dump_deaths", (F.col("obitosNovos") >= min_count) & (d_score > z), d_score),
        flag("zero_run", (x == 0) & (F.col("run_length") >= zero_run)
             & (F.col("_before") >= active_mean), F.col("run_length").cast("double")),
        flag("negative_count", (x < 0) | (F.col("obitosNovos") < 0),
             F.least(x, F.col("obitosNovos")).cast("double")),
    )
    flagged = df.select("codmun", "data", "casosNovos", "obitosNovos", "baseline_mean", "baseline_std",
                        "baseline_n", "run_length", F.explode(F.filter(kinds, lambda k: k.isNotNull())).alias("k"))
    return flagged.select("codmun", "data", "k.anomaly", "k.score", "casosNovos", "obitosNovos",
                          "baseline_mean", "baseline_std", "baseline_n", "run_length")




# ---------------------------------------------------------------- the same results in plain SQL

def _series_sql() -> dict[str, str]:
    from boletim.plans.sql_text import with_current
    cols = ", ".join(CURRENT_COLUMNS)
    out = {}
    out["panel_current_revision"] = with_current(f"SELECT {cols} FROM cur")
    out["peak_day_per_place"] = with_current("""
SELECT codmun, arg_min(data, struct_pack(neg := -casosNovos, d := data))
         FILTER (WHERE casosNovos IS NOT NULL) AS peak_day,
       max(casosNovos) AS peak_new, count(*)::BIGINT AS reports
FROM cur WHERE codmun IS NOT NULL GROUP BY codmun HAVING max(casosNovos) IS NOT NULL""")
    out["first_report_per_place"] = with_current("""
SELECT codmun, min(data) AS first_report, min(data) FILTER (WHERE casosAcumulado > 0) AS first_case,
       min(data) FILTER (WHERE obitosAcumulado > 0) AS first_death
FROM cur WHERE codmun IS NOT NULL GROUP BY codmun""")
    out["panel_gap_fill"] = with_current("""
, m AS (
  SELECT *, lead(data) OVER (PARTITION BY codmun ORDER BY data) AS nxt FROM cur WHERE codmun IS NOT NULL
), days AS (
  SELECT codmun, casosAcumulado, obitosAcumulado, casosNovos, obitosNovos, data AS reported,
         unnest(generate_series(data, coalesce(nxt - INTERVAL 1 DAY, data), INTERVAL 1 DAY))::DATE AS day
  FROM m
)
SELECT codmun, day AS data, casosAcumulado, obitosAcumulado,
       CASE WHEN day = reported THEN casosNovos ELSE 0 END::BIGINT AS casosNovos,
       CASE WHEN day = reported THEN obitosNovos ELSE 0 END::BIGINT AS obitosNovos,
       day <> reported AS filled
FROM days""")
    out["moving_average_7d"] = with_current("""
SELECT codmun, data,
       avg(casosNovos) OVER w AS media_casos_7d, avg(obitosNovos) OVER w AS media_obitos_7d,
       count(casosNovos) OVER w::INTEGER AS n_casos
FROM cur WHERE codmun IS NOT NULL
WINDOW w AS (PARTITION BY codmun ORDER BY data RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)""")
    out["cumulative_decrease_report"] = with_current("""
SELECT codmun, data, prev_data, casos_prev, casos, obitos_prev, obitos FROM (
  SELECT codmun, data, lag(data) OVER w AS prev_data, lag(casosAcumulado) OVER w AS casos_prev,
         casosAcumulado AS casos, lag(obitosAcumulado) OVER w AS obitos_prev, obitosAcumulado AS obitos
  FROM cur WHERE codmun IS NOT NULL WINDOW w AS (PARTITION BY codmun ORDER BY data))
WHERE prev_data IS NOT NULL AND (coalesce(casos < casos_prev, false) OR coalesce(obitos < obitos_prev, false))""")
    out["cumulative_consistency"] = with_current("""
SELECT * FROM (
  SELECT codmun, data, measure, expected, actual, actual - expected AS diff FROM (
    SELECT codmun, data, 'casos' AS measure,
           CASE WHEN lag(data) OVER w IS NULL THEN casosNovos ELSE lag(casosAcumulado) OVER w + casosNovos END
             AS expected, casosAcumulado AS actual
    FROM cur WHERE codmun IS NOT NULL WINDOW w AS (PARTITION BY codmun ORDER BY data)
    UNION ALL
    SELECT codmun, data, 'obitos',
           CASE WHEN lag(data) OVER w IS NULL THEN obitosNovos ELSE lag(obitosAcumulado) OVER w + obitosNovos END,
           obitosAcumulado
    FROM cur WHERE codmun IS NOT NULL WINDOW w AS (PARTITION BY codmun ORDER BY data)))
WHERE expected IS NOT NULL AND actual IS NOT NULL AND expected <> actual""")
    return out


SQL_STATEMENTS = _series_sql()
PANEL_CURRENT_REVISION_SQL = SQL_STATEMENTS["panel_current_revision"]
PEAK_DAY_PER_PLACE_SQL = SQL_STATEMENTS["peak_day_per_place"]
FIRST_REPORT_PER_PLACE_SQL = SQL_STATEMENTS["first_report_per_place"]
PANEL_GAP_FILL_SQL = SQL_STATEMENTS["panel_gap_fill"]
MOVING_AVERAGE_7D_SQL = SQL_STATEMENTS["moving_average_7d"]
CUMULATIVE_DECREASE_REPORT_SQL = SQL_STATEMENTS["cumulative_decrease_report"]
CUMULATIVE_CONSISTENCY_SQL = SQL_STATEMENTS["cumulative_consistency"]
