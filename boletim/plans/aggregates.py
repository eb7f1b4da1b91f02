"""State, region and national totals built from current reports.

Sums run as partial-plus-final hash aggregates, so a hot state (one state
holds a tenth of the panel) is pre-aggregated in every task before the
shuffle and never lands whole in one task.  The ``estados`` register is a
fixed 27-row table, so joining it is a broadcast of a bounded side.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.functions.dates import report_date, week_start
from boletim.functions.rates import double_ratio
from boletim.functions.text import nfc_trim
from boletim.operators.revisions import current_panel, is_national, latest_per_place, municipal


def _sum(c: str, name: str):
    return F.sum(F.col(c)).alias(name)


def state_daily_totals(panel: DataFrame) -> DataFrame:
    """Per state and date, sums of current municipal reports and how many places reported."""
    rows = municipal(current_panel(panel))
    return rows.groupBy("estado", "data").agg(
        _sum("casosNovos", "casos_novos"), _sum("obitosNovos", "obitos_novos"),
        _sum("casosAcumulado", "casos_acumulados"), _sum("obitosAcumulado", "obitos_acumulados"),
        F.count(F.lit(1)).alias("places"))


def reporting_completeness(panel: DataFrame, municipios: DataFrame) -> DataFrame:
    """Per state and date, how many register municipalities sent a current report.

    ``registered`` counts the state's municipalities in the register;
    ``reporting`` counts distinct register municipalities of that state with
    a current report on the date; ``share`` is their ratio.  Both sides are
    aggregated per state before they meet, so the join is between small
    frames.
    """
    register = municipios.select("codmun", F.col("estado").alias("reg_estado"))
    registered = register.groupBy("reg_estado").agg(F.count(F.lit(1)).alias("registered"))
    reports = (municipal(current_panel(panel)).select("codmun", "data")
               .join(register, "codmun", "inner")
               .groupBy(F.col("reg_estado").alias("estado"), "data")
               .agg(F.count(F.lit(1)).alias("reporting")))   # one current row per place and day
    joined = reports.join(registered, F.col("estado") == F.col("reg_estado"), "inner")
    return joined.select("estado", "data", "reporting", "registered",
                         (F.col("reporting") / F.col("registered")).alias("share"))


def region_daily_totals(panel: DataFrame, estados: DataFrame) -> DataFrame:
    """Per region and date, new cases and deaths of current municipal reports.

    Each row's region comes from its state in the register, not from the row.
    """
    rows = municipal(current_panel(panel)).select("estado", "data", "casosNovos", "obitosNovos")
    regions = F.broadcast(estados.select("estado", F.col("regiao").alias("_regiao")))
    joined = rows.join(regions, "estado", "left")
    return joined.groupBy(F.col("_regiao").alias("regiao"), "data").agg(
        _sum("casosNovos", "casos_novos"), _sum("obitosNovos", "obitos_novos"),
        F.count(F.lit(1)).alias("places"))


def epi_week_state_totals(panel: DataFrame) -> DataFrame:
    """Weekly (Sunday-start) new cases and deaths per state from current municipal reports."""
    rows = municipal(current_panel(panel)).withColumn("week_start", week_start("data"))
    return rows.groupBy("estado", "week_start").agg(
        _sum("casosNovos", "casos_novos"), _sum("obitosNovos", "obitos_novos"),
        F.count(F.lit(1)).alias("reports"))


def week_over_week_growth(panel: DataFrame) -> DataFrame:
    """Week-over-week change of new cases per state, by Sunday-start week."""
    weekly = (municipal(current_panel(panel)).withColumn("week_start", week_start("data"))
              .groupBy("estado", "week_start").agg(_sum("casosNovos", "casos")))
    prev = weekly.select(F.col("estado").alias("_estado"),
                         F.date_add(F.col("week_start"), 7).alias("_week"),
                         F.col("casos").alias("casos_prev"))
    joined = weekly.join(prev, F.col("estado").eqNullSafe(F.col("_estado"))
                         & (F.col("week_start") == F.col("_week")), "left")
    growth = F.when(F.col("casos").isNotNull() & F.col("casos_prev").isNotNull() & (F.col("casos_prev") != 0),
                    F.col("casos").cast("double") / F.col("casos_prev").cast("double") - F.lit(1.0))
    return joined.select("estado", "week_start", "casos", "casos_prev", growth.alias("growth"))


def _latest_municipal(panel: DataFrame) -> DataFrame:
    return latest_per_place(municipal(panel))


def health_region_summary(panel: DataFrame) -> DataFrame:
    """Per health region, sums over each municipality's latest report and the incidence."""
    latest = _latest_municipal(panel)
    agg = latest.groupBy("codRegiaoSaude").agg(
        F.count(F.lit(1)).alias("places"), _sum("casosAcumulado", "casos"),
        _sum("obitosAcumulado", "obitos"), _sum("populacaoTCU2019", "populacao"))
    return agg.withColumn("incidencia", double_ratio("casos", "populacao", 100_000))


def metro_interior_comparison(panel: DataFrame) -> DataFrame:
    """Metropolitan against interior municipalities per state, on their latest reports."""
    latest = _latest_municipal(panel)
    agg = latest.groupBy("estado", "interior_metropolitana").agg(
        F.count(F.lit(1)).alias("places"), _sum("casosAcumulado", "casos"),
        _sum("obitosAcumulado", "obitos"), _sum("populacaoTCU2019", "populacao"))
    return (agg.withColumn("incidencia", double_ratio("casos", "populacao", 100_000))
            .withColumn("letalidade", double_ratio("obitos", "casos", 100)))


def state_ranking_latest(panel: DataFrame) -> DataFrame:
    """States ranked by mortality per 100,000 on the last date that has state rows.

    The ranked frame holds one row per state on one date, a bounded set, so a
    single ordered window over it is cheap.
    """
    states = current_panel(panel).filter((F.col("grain") == "estado"))
    last = states.agg(F.max("data").alias("_last"))
    on_last = states.join(F.broadcast(last), F.col("data") == F.col("_last"))
    mort = double_ratio("obitosAcumulado", "populacaoTCU2019", 100_000)
    rows = on_last.select("estado", "data", "casosAcumulado", "obitosAcumulado", mort.alias("mortalidade"))
    w = Window.orderBy(F.col("mortalidade").desc_nulls_last(), F.col("estado").asc())
    return rows.select(F.row_number().over(w).cast("int").alias("rank"), "estado", "data",
                       "casosAcumulado", "obitosAcumulado", "mortalidade")


def top_places_per_state_latest(panel: DataFrame, k: int = 5) -> DataFrame:
    """Per state, the ``k`` municipalities with the highest incidence on their latest report.

    The per-state ``row_number() <= k`` is planned with a partial group limit
    before the shuffle, so even the hot state sends only ``k`` rows per task.
    """
    latest = (_latest_municipal(panel)
              .withColumn("incidencia", double_ratio("casosAcumulado", "populacaoTCU2019", 100_000))
              .filter(F.col("incidencia").isNotNull()))
    w = Window.partitionBy("estado").orderBy(F.col("incidencia").desc(), F.col("codmun").asc())
    top = latest.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.select("estado", F.col("rank").cast("int"), "codmun", nfc_trim("municipio").alias("municipio"),
                      "data", "incidencia")


def state_reconciliation(panel: DataFrame) -> DataFrame:
    """Each current state row against the sum of its current municipal rows on that date.

    One pass: both kinds of rows meet in the same aggregate per state and date.
    """
    state, place = F.col("grain") == "estado", F.col("grain") == "municipio"
    both = current_panel(panel).groupBy("estado", "data").agg(
        F.count(F.when(state, 1)).alias("rows"),
        F.max(F.when(state, F.col("casosNovos"))).alias("state_new"),
        F.max(F.when(state, F.col("obitosNovos"))).alias("state_deaths"),
        F.sum(F.when(place, F.col("casosNovos"))).alias("municipal_new"),
        F.sum(F.when(place, F.col("obitosNovos"))).alias("municipal_deaths"))
    return both.filter(F.col("rows") > 0).select(
        "estado", "data", "state_new", "municipal_new",
        F.try_subtract(F.col("state_new"), F.col("municipal_new")).alias("diff"),
        "state_deaths", "municipal_deaths",
        F.try_subtract(F.col("state_deaths"), F.col("municipal_deaths")).alias("diff_deaths"))


def national_reconciliation(panel: DataFrame) -> DataFrame:
    """Each current national row against the sum of the current state rows on that date, in one pass."""
    state = F.col("grain") == "estado"
    both = current_panel(panel.filter(F.col("codmun").isNull())).groupBy("data").agg(
        F.count(F.when(is_national(), 1)).alias("rows"),
        F.max(F.when(is_national(), F.col("casosAcumulado"))).alias("national_cases"),
        F.sum(F.when(state, F.col("casosAcumulado"))).alias("state_cases"),
        F.count(F.when(state, 1)).alias("states"))
    return both.filter(F.col("rows") > 0).select(
        "data", "national_cases", "state_cases", "states",
        F.try_subtract(F.col("national_cases"), F.col("state_cases")).alias("diff"))


def register_population_check(municipios: DataFrame, estados: DataFrame) -> DataFrame:
    """Each state's population against the sum of its municipalities' in the register."""
    sums = municipios.groupBy(F.col("estado").alias("_estado")).agg(
        F.count(F.lit(1)).alias("places"), _sum("populacaoTCU2019", "municipal_pop"),
        F.count(F.when(F.col("populacaoTCU2019").isNull(), F.lit(1))).alias("unknown"))
    joined = estados.join(sums, F.col("estado") == F.col("_estado"), "left")
    return joined.select(
        "estado", F.col("populacaoTCU2019").alias("state_pop"),
        F.coalesce(F.col("places"), F.lit(0)).cast("bigint").alias("places"),
        "municipal_pop", F.coalesce(F.col("unknown"), F.lit(0)).cast("bigint").alias("unknown"),
        F.try_subtract(F.col("populacaoTCU2019"), F.col("municipal_pop")).alias("diff"))


def approx_distinct_places_per_state(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct municipalities that ever reported, per state (HyperLogLog++)."""
    return (municipal(panel).groupBy("estado")
            .agg(F.approx_count_distinct("codmun", rsd).cast("double").alias("places_estimate")))


def approx_daily_reporting_places(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct municipalities reporting on each date (HyperLogLog++)."""
    rows = municipal(panel).select("codmun", report_date("data").alias("data")).filter(F.col("data").isNotNull())
    return rows.groupBy("data").agg(
        F.approx_count_distinct("codmun", rsd).cast("double").alias("places_estimate"))


def approx_incidence_percentiles(panel: DataFrame, estados: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of municipal incidence per region.

    Uses each municipality's latest current report and the region of its
    state in the register; ``percentile_approx`` keeps a bounded sketch per
    group, so a large region is summarised without sorting it.
    """
    latest = _latest_municipal(panel)
    regions = F.broadcast(estados.select("estado", F.col("regiao").alias("_regiao")))
    rows = (latest.join(regions, "estado", "left")
            .withColumn("incidencia", double_ratio("casosAcumulado", "populacaoTCU2019", 100_000))
            .filter(F.col("incidencia").isNotNull()))
    q = F.percentile_approx("incidencia", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy(F.col("_regiao").alias("regiao")).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("regiao", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


BULLETIN_LEVELS = {"estado_semana": ["regiao", "estado", "semana"], "estado": ["regiao", "estado"],
                   "regiao_semana": ["regiao", "semana"], "regiao": ["regiao"], "semana": ["semana"], "total": []}


def bulletin_totals(panel: DataFrame, estados: DataFrame) -> DataFrame:
    """New cases and deaths by region, state and week, with every subtotal and the grand total.

    ``nivel`` names what a row is a total of; columns outside it are NULL.  Reports are first added up
    per municipality and week, then all levels come from one aggregate over grouping sets.
    """
    regions = F.broadcast(estados.select("estado", F.col("regiao").alias("_regiao")))  # 27 rows
    weekly = (municipal(current_panel(panel)).select("codmun", "estado", "data", "casosNovos", "obitosNovos")
              .groupBy("codmun", "estado", week_start("data").alias("semana"))
              .agg(_sum("casosNovos", "casos"), _sum("obitosNovos", "obitos"))
              .join(regions, "estado", "left").withColumnRenamed("_regiao", "regiao"))
    keys = ["regiao", "estado", "semana"]
    # A bit of grouping_id is set for each key that a row is a total over, the first key highest.
    level = F.lit(None)
    for name, kept in BULLETIN_LEVELS.items():
        over = sum(1 << len(keys) - 1 - i for i, k in enumerate(keys) if k not in kept)
        level = F.when(F.grouping_id() == over, name).otherwise(level)
    totals = weekly.groupingSets([[F.col(k) for k in v] for v in BULLETIN_LEVELS.values()], *keys).agg(
        level.alias("nivel"), _sum("casos", "casos_novos"), _sum("obitos", "obitos_novos"),
        F.count_distinct("codmun").alias("places"))
    return totals.filter("places > 0").select("nivel", *keys, "casos_novos", "obitos_novos", "places")


# How likely one case infects another k days later: k^2 exp(-k / 1.6), for 21 days, adding up to 1.
INFECTION_DAYS = 21
_INFECTIVITY = [k * k * math.exp(-k / 1.6) for k in range(1, INFECTION_DAYS + 1)]
INFECTIVITY = [w / sum(_INFECTIVITY) for w in _INFECTIVITY]


def reproduction_number_daily(panel: DataFrame) -> DataFrame:
    """Each state's effective reproduction number by day: new cases of a week over the infection pressure on it.

    Days without reports count as 0 cases, and so do days whose corrections outweigh the new cases.
    ``r`` is NULL while the week's pressure is below one case.  Series are per state and day, so every
    window here is bounded by the span of dates.
    """
    place = Window.partitionBy("estado").orderBy("data")
    daily = municipal(current_panel(panel)).groupBy("estado", "data").agg(
        F.greatest(F.coalesce(F.sum("casosNovos"), F.lit(0)), F.lit(0)).alias("cases"))
    until = F.coalesce(F.date_sub(F.lead("data").over(place), 1), F.col("data"))
    days = (daily.withColumn("_until", until)
            .select("estado", "cases", F.posexplode(F.sequence("data", "_until")).alias("_silent", "data"))
            .select("estado", "data", F.when(F.col("_silent") == 0, F.col("cases")).otherwise(0).alias("cases")))
    # The days before, latest first, meet the weights of 1, 2, ... days.
    before = F.reverse(F.collect_list("cases").over(place.rowsBetween(-INFECTION_DAYS, -1)))
    weights = F.array(*map(F.lit, INFECTIVITY))
    pressure = F.aggregate(F.zip_with(before, weights, lambda c, w: F.coalesce(c * w, F.lit(0.0))), F.lit(0.0), lambda a, x: a + x)
    week = place.rowsBetween(-6, 0)
    return days.withColumn("pressure", pressure).select(
        "estado", "data", F.sum("cases").over(week).alias("casos_7d"), F.sum("pressure").over(week).alias("_pressure")).select(
        "estado", "data", "casos_7d", F.when(F.col("_pressure") >= 1, F.col("casos_7d") / F.col("_pressure")).alias("r"))


# ---------------------------------------------------------------- the same results in plain SQL

def _aggregates_sql() -> dict[str, str]:
    from boletim.plans.sql_text import double_ratio_sql, with_current
    week = "(data - (dayofweek(data))::INTEGER)"  # dayofweek: Sunday = 0
    out = {}
    out["state_daily_totals"] = with_current("""
SELECT estado, data, sum(casosNovos)::BIGINT AS casos_novos, sum(obitosNovos)::BIGINT AS obitos_novos,
       sum(casosAcumulado)::BIGINT AS casos_acumulados, sum(obitosAcumulado)::BIGINT AS obitos_acumulados,
       count(*)::BIGINT AS places
FROM cur WHERE codmun IS NOT NULL GROUP BY estado, data""")
    out["region_daily_totals"] = with_current("""
SELECT e.regiao, c.data, sum(c.casosNovos)::BIGINT AS casos_novos, sum(c.obitosNovos)::BIGINT AS obitos_novos,
       count(*)::BIGINT AS places
FROM cur c LEFT JOIN estados e ON c.estado = e.estado
WHERE c.codmun IS NOT NULL GROUP BY e.regiao, c.data""")
    out["epi_week_state_totals"] = with_current(f"""
SELECT estado, {week} AS week_start, sum(casosNovos)::BIGINT AS casos_novos,
       sum(obitosNovos)::BIGINT AS obitos_novos, count(*)::BIGINT AS reports
FROM cur WHERE codmun IS NOT NULL GROUP BY ALL""")
    out["week_over_week_growth"] = with_current(f"""
, wk AS (SELECT estado, {week} AS week_start, sum(casosNovos)::BIGINT AS casos
         FROM cur WHERE codmun IS NOT NULL GROUP BY ALL)
SELECT a.estado, a.week_start, a.casos, b.casos AS casos_prev,
       CASE WHEN a.casos IS NOT NULL AND b.casos IS NOT NULL AND b.casos <> 0
            THEN a.casos::DOUBLE / b.casos::DOUBLE - 1.0 END AS growth
FROM wk a LEFT JOIN wk b ON a.estado IS NOT DISTINCT FROM b.estado AND b.week_start + 7 = a.week_start""")
    out["health_region_summary"] = with_current(f"""
SELECT codRegiaoSaude, count(*)::BIGINT AS places, sum(casosAcumulado)::BIGINT AS casos,
       sum(obitosAcumulado)::BIGINT AS obitos, sum(populacaoTCU2019)::BIGINT AS populacao,
       {double_ratio_sql('sum(casosAcumulado)', 'sum(populacaoTCU2019)', 100_000)} AS incidencia
FROM latest WHERE codmun IS NOT NULL GROUP BY codRegiaoSaude""")
    out["metro_interior_comparison"] = with_current(f"""
SELECT estado, interior_metropolitana, count(*)::BIGINT AS places, sum(casosAcumulado)::BIGINT AS casos,
       sum(obitosAcumulado)::BIGINT AS obitos, sum(populacaoTCU2019)::BIGINT AS populacao,
       {double_ratio_sql('sum(casosAcumulado)', 'sum(populacaoTCU2019)', 100_000)} AS incidencia,
       {double_ratio_sql('sum(obitosAcumulado)', 'sum(casosAcumulado)', 100)} AS letalidade
FROM latest WHERE codmun IS NOT NULL GROUP BY estado, interior_metropolitana""")
    out["state_ranking_latest"] = with_current(f"""
, st AS (SELECT * FROM cur WHERE codmun IS NULL AND estado IS NOT NULL)
SELECT row_number() OVER (ORDER BY mortalidade DESC NULLS LAST, estado ASC)::INTEGER AS rank, *
FROM (SELECT estado, data, casosAcumulado, obitosAcumulado,
             {double_ratio_sql('obitosAcumulado', 'populacaoTCU2019', 100_000)} AS mortalidade
      FROM st WHERE data = (SELECT max(data) FROM st))""")
    out["top_places_per_state_latest"] = with_current(f"""
SELECT estado, rank, codmun, municipio, data, incidencia FROM (
  SELECT estado, row_number() OVER (PARTITION BY estado ORDER BY incidencia DESC, codmun ASC)::INTEGER AS rank,
         codmun, nfc_normalize(trim(municipio)) AS municipio, data, incidencia
  FROM (SELECT *, {double_ratio_sql('casosAcumulado', 'populacaoTCU2019', 100_000)} AS incidencia
        FROM latest WHERE codmun IS NOT NULL)
  WHERE incidencia IS NOT NULL)
WHERE rank <= 5""")
    out["state_reconciliation"] = with_current("""
, st AS (SELECT estado, data, casosNovos AS state_new, obitosNovos AS state_deaths
         FROM cur WHERE codmun IS NULL AND estado IS NOT NULL),
mu AS (SELECT estado, data, sum(casosNovos)::BIGINT AS municipal_new, sum(obitosNovos)::BIGINT AS municipal_deaths
       FROM cur WHERE codmun IS NOT NULL GROUP BY estado, data)
SELECT st.estado, st.data, state_new, municipal_new, state_new - municipal_new AS diff,
       state_deaths, municipal_deaths, state_deaths - municipal_deaths AS diff_deaths
FROM st LEFT JOIN mu ON st.estado = mu.estado AND st.data = mu.data""")
    out["national_reconciliation"] = with_current("""
, na AS (SELECT data, casosAcumulado AS national_cases FROM cur
         WHERE codmun IS NULL AND estado IS NULL AND trim(regiao) = 'Nacional'),
st AS (SELECT data, sum(casosAcumulado)::BIGINT AS state_cases, count(*)::BIGINT AS states
       FROM cur WHERE codmun IS NULL AND estado IS NOT NULL GROUP BY data)
SELECT na.data, national_cases, state_cases, coalesce(states, 0)::BIGINT AS states,
       national_cases - state_cases AS diff
FROM na LEFT JOIN st ON na.data = st.data""")
    out["register_population_check"] = """
SELECT e.estado, e.populacaoTCU2019 AS state_pop, coalesce(m.places, 0)::BIGINT AS places, m.municipal_pop,
       coalesce(m.unknown, 0)::BIGINT AS unknown, e.populacaoTCU2019 - m.municipal_pop AS diff
FROM estados e LEFT JOIN (
  SELECT estado, count(*) AS places, sum(populacaoTCU2019)::BIGINT AS municipal_pop,
         count(*) FILTER (WHERE populacaoTCU2019 IS NULL) AS unknown
  FROM municipios GROUP BY estado) m ON e.estado = m.estado"""
    out["reporting_completeness"] = with_current("""
, reg AS (SELECT estado, count(*) AS registered FROM municipios GROUP BY estado),
rep AS (SELECT m.estado, c.data, count(DISTINCT c.codmun) AS reporting
        FROM cur c JOIN municipios m ON c.codmun = m.codmun WHERE c.codmun IS NOT NULL GROUP BY m.estado, c.data)
SELECT rep.estado, rep.data, rep.reporting::BIGINT AS reporting, reg.registered::BIGINT AS registered,
       rep.reporting::DOUBLE / reg.registered::DOUBLE AS share
FROM rep JOIN reg ON rep.estado = reg.estado""")
    places = "CASE " + " ".join(
        f"WHEN GROUPING(regiao, estado, semana) = {sum(1 << 2 - i for i, k in enumerate(['regiao', 'estado', 'semana']) if k not in kept)} THEN '{name}'"
        for name, kept in BULLETIN_LEVELS.items()) + " END"
    out["bulletin_totals"] = with_current(f"""
, m AS (SELECT c.codmun, c.estado, e.regiao AS regiao, c.casosNovos, c.obitosNovos,
               (c.data - (dayofweek(c.data))::INTEGER)::DATE AS semana
        FROM (SELECT * EXCLUDE (regiao) FROM cur) c LEFT JOIN estados e ON c.estado = e.estado WHERE c.codmun IS NOT NULL)
SELECT {places} AS nivel, regiao, estado, semana, sum(casosNovos)::BIGINT AS casos_novos,
       sum(obitosNovos)::BIGINT AS obitos_novos, count(DISTINCT codmun)::BIGINT AS places
FROM m GROUP BY GROUPING SETS ({', '.join(f"({', '.join(v)})" for v in BULLETIN_LEVELS.values())})
HAVING count(*) > 0""")
    out["reproduction_number_daily"] = with_current(f"""
, s AS (SELECT estado, data, greatest(coalesce(sum(casosNovos), 0), 0)::DOUBLE AS i FROM cur WHERE codmun IS NOT NULL GROUP BY ALL
), d AS (SELECT estado, unnest(generate_series(min(data), max(data), INTERVAL 1 DAY))::DATE AS data FROM s GROUP BY estado
), weight AS (SELECT k, k * k * exp(-k / 1.6) / sum(k * k * exp(-k / 1.6)) OVER () AS w FROM range(1, {INFECTION_DAYS + 1}) t(k)
), p AS (SELECT s.estado, (s.data + weight.k::INTEGER)::DATE AS data, sum(s.i * w) AS p FROM s, weight GROUP BY ALL
), daily AS (
  SELECT d.estado, d.data, coalesce(s.i, 0) AS i, coalesce(p.p, 0) AS p FROM d
  LEFT JOIN s ON s.estado IS NOT DISTINCT FROM d.estado AND s.data = d.data
  LEFT JOIN p ON p.estado IS NOT DISTINCT FROM d.estado AND p.data = d.data)
SELECT estado, data, sum(i) OVER week::BIGINT AS casos_7d,
       CASE WHEN sum(p) OVER week >= 1 THEN sum(i) OVER week / sum(p) OVER week END AS r
FROM daily WINDOW week AS (PARTITION BY estado ORDER BY data ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)""")
    return out


SQL_STATEMENTS = _aggregates_sql()
STATE_DAILY_TOTALS_SQL = SQL_STATEMENTS["state_daily_totals"]
REGION_DAILY_TOTALS_SQL = SQL_STATEMENTS["region_daily_totals"]
EPI_WEEK_STATE_TOTALS_SQL = SQL_STATEMENTS["epi_week_state_totals"]
WEEK_OVER_WEEK_GROWTH_SQL = SQL_STATEMENTS["week_over_week_growth"]
HEALTH_REGION_SUMMARY_SQL = SQL_STATEMENTS["health_region_summary"]
METRO_INTERIOR_COMPARISON_SQL = SQL_STATEMENTS["metro_interior_comparison"]
STATE_RANKING_LATEST_SQL = SQL_STATEMENTS["state_ranking_latest"]
TOP_PLACES_PER_STATE_LATEST_SQL = SQL_STATEMENTS["top_places_per_state_latest"]
STATE_RECONCILIATION_SQL = SQL_STATEMENTS["state_reconciliation"]
NATIONAL_RECONCILIATION_SQL = SQL_STATEMENTS["national_reconciliation"]
REGISTER_POPULATION_CHECK_SQL = SQL_STATEMENTS["register_population_check"]
REPORTING_COMPLETENESS_SQL = SQL_STATEMENTS["reporting_completeness"]
BULLETIN_TOTALS_SQL = SQL_STATEMENTS["bulletin_totals"]
REPRODUCTION_NUMBER_DAILY_SQL = SQL_STATEMENTS["reproduction_number_daily"]
