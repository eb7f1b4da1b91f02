"""The dashboard's nine headline indicators.

Each indicator is defined once, as a record of output name, per-row
expression and group, and that record drives the single-indicator queries,
the one-row headline, the latest snapshots and the publish job.

Peaks follow the dashboard's definition: each indicator is the largest value
reached by any place on any date, over every grain and every row (repeats
included), not a value of the last date.  Rates are exact and rounded half
away from zero to one decimal; the dashboard's ``decimal(5,1)`` and
``decimal(4,1)`` bounds turn a value that does not fit into NULL, so a peak
is the largest value that fits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boletim.functions.rates import scaled_ratio
from boletim.functions.text import nfc_trim
from boletim.operators.joins import dimension_join
from boletim.operators.relational import peak
from boletim.operators.revisions import (
    PLACE_KEYS, current_panel, has_place, is_national, latest_per_place, municipal, tie_break, with_place, with_report_date,
)


@dataclass(frozen=True)
class Indicator:
    name: str          # output column
    group: int         # 1 recovery, 2 cases, 3 deaths
    source: str        # panel column it reads (numerator for rates)
    denominator: str | None = None
    per: int | None = None
    precision: int | None = None   # dashboard bound for rates

    def value(self, precision: int | None = None) -> Column:
        """Per-row value; rates bounded to ``decimal(precision, 1)``."""
        if self.denominator is None:
            return F.col(self.source).cast("bigint")
        p = precision if precision is not None else self.precision
        return scaled_ratio(self.source, self.denominator, self.per, p, 1)


INDICATORS = [
    Indicator("Casos_Recuperados", 1, "Recuperadosnovos"),
    Indicator("Em_Acompanhamento", 1, "emAcompanhamentoNovos"),
    Indicator("Casos_Acumulados", 2, "casosAcumulado"),
    Indicator("Casos_Novos", 2, "casosNovos"),
    Indicator("Incidencia", 2, "casosAcumulado", "populacaoTCU2019", 100_000, 5),
    Indicator("Obitos_Acumulados", 3, "obitosAcumulado"),
    Indicator("Obitos_Novos", 3, "obitosNovos"),
    Indicator("Letalidade", 3, "obitosAcumulado", "casosAcumulado", 100, 5),
    Indicator("Mortalidade", 3, "obitosAcumulado", "populacaoTCU2019", 100_000, 4),
]
BY_NAME = {i.name: i for i in INDICATORS}


def group_names(group: int) -> list[str]:
    return [i.name for i in INDICATORS if i.group == group]


def peak_indicator(panel: DataFrame, name: str, precision: int | None = None) -> DataFrame:
    """One indicator's peak over every place and date: at most one row."""
    ind = BY_NAME[name]
    return peak(panel, {name: ind.value(precision)})


def recovered_cases(panel: DataFrame) -> DataFrame:
    """Largest recovered count ever reported (``Casos_Recuperados``)."""
    return peak_indicator(panel, "Casos_Recuperados")


def under_follow_up(panel: DataFrame) -> DataFrame:
    """Largest count of cases under follow-up ever reported (``Em_Acompanhamento``)."""
    return peak_indicator(panel, "Em_Acompanhamento")


def cumulative_cases(panel: DataFrame) -> DataFrame:
    """Largest cumulative case count ever reported (``Casos_Acumulados``)."""
    return peak_indicator(panel, "Casos_Acumulados")


def new_cases(panel: DataFrame) -> DataFrame:
    """Worst single day of new cases of any place (``Casos_Novos``)."""
    return peak_indicator(panel, "Casos_Novos")


def incidence(panel: DataFrame, precision: int = 5) -> DataFrame:
    """Highest cumulative cases per 100,000 people (``Incidencia``, ``decimal(precision,1)``)."""
    return peak_indicator(panel, "Incidencia", precision)


def cumulative_deaths(panel: DataFrame) -> DataFrame:
    """Largest cumulative death count ever reported (``Obitos_Acumulados``)."""
    return peak_indicator(panel, "Obitos_Acumulados")


def new_deaths(panel: DataFrame) -> DataFrame:
    """Worst single day of new deaths of any place (``Obitos_Novos``)."""
    return peak_indicator(panel, "Obitos_Novos")


def lethality(panel: DataFrame, precision: int = 5) -> DataFrame:
    """Highest percentage of cumulative cases that ended in death (``Letalidade``)."""
    return peak_indicator(panel, "Letalidade", precision)


def mortality(panel: DataFrame, precision: int = 4) -> DataFrame:
    """Highest cumulative deaths per 100,000 people (``Mortalidade``, ``decimal(precision,1)``)."""
    return peak_indicator(panel, "Mortalidade", precision)


def headline_indicators(panel: DataFrame, names: list[str] | None = None) -> DataFrame:
    """All nine peaks in one row, from a single scan and one aggregate."""
    chosen = [BY_NAME[n] for n in names] if names else INDICATORS
    return peak(panel, {i.name: i.value() for i in chosen})


def snapshot_columns(prefix_cols: list[Column]) -> list[Column]:
    """Nine indicator values of a report row, rates as exact ``decimal(18,1)``."""
    cols = list(prefix_cols)
    for i in INDICATORS:
        cols.append(i.value(18).alias(i.name))
    return cols


def latest_snapshot(panel: DataFrame, where: Column | None = None) -> DataFrame:
    """The nine indicators on the last recorded date of a selection of places.

    ``where`` selects panel rows (default: the national series, trimmed
    ``regiao`` = ``Nacional``).  The last date is the selection's latest
    readable date; each selected place with a row on that date gives one row,
    its latest publication winning.  The one-row last-date frame is broadcast,
    so the panel is scanned without a shuffle before the per-place choice.
    """
    selector = where if where is not None else (F.trim(F.col("regiao")) == F.lit("Nacional"))
    selected = with_report_date(panel.filter(selector)).filter(F.col("data").isNotNull())
    last = selected.agg(F.max("data").alias("_last"))
    on_last = selected.join(F.broadcast(last), F.col("data") == F.col("_last")).drop("_last")
    placed = with_place(on_last)
    w = Window.partitionBy(*PLACE_KEYS).orderBy(F.col("publicado_em").desc_nulls_last(), *tie_break(panel))
    winners = placed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return winners.select(*snapshot_columns([
        F.col("regiao"), F.col("estado"), F.col("codmun"), F.col("municipio"), F.col("data")]))


def latest_snapshot_by_place(panel: DataFrame) -> DataFrame:
    """Each place's own latest report with its indicators (municipal, state and national)."""
    latest = latest_per_place(panel.filter(has_place()))
    rate = {i.name: i for i in INDICATORS}
    return latest.select(
        F.col("grain"), F.col("codmun"), F.col("estado"),
        nfc_trim("municipio").alias("municipio"), F.col("data"),
        "casosAcumulado", "casosNovos", "obitosAcumulado", "obitosNovos",
        "Recuperadosnovos", "emAcompanhamentoNovos",
        rate["Incidencia"].value(18).alias("incidencia"),
        rate["Letalidade"].value(18).alias("letalidade"),
        rate["Mortalidade"].value(18).alias("mortalidade"),
    )


def state_daily_dashboard(panel: DataFrame) -> DataFrame:
    """The nine indicators of every current state row, per state and reported date."""
    states = current_panel(panel).filter(F.col("grain") == "estado")
    return states.select(*snapshot_columns([F.col("estado"), F.col("data")]))


def municipal_daily_dashboard(panel: DataFrame) -> DataFrame:
    """The nine indicators of every current municipal row, per municipality and reported date."""
    places = current_panel(municipal(panel))
    names = panel.select("municipio").distinct().select("municipio", nfc_trim("municipio").alias("name"))
    return dimension_join(places, names, ["municipio"]).select(*snapshot_columns([
        F.col("codmun"), F.col("estado"), F.col("name").alias("municipio"), F.col("data")]))


def national_daily_dashboard(panel: DataFrame) -> DataFrame:
    """The nine indicators of the current national row on every reported date."""
    national = current_panel(panel).filter(is_national())
    return national.select(*snapshot_columns([F.col("data")]))



# ---------------------------------------------------------------- the same results in plain SQL

def _value_sql(ind: Indicator, precision: int | None = None) -> str:
    from boletim.plans.sql_text import rate_sql
    if ind.denominator is None:
        return f"{ind.source}::BIGINT"
    return rate_sql(ind.source, ind.denominator, ind.per, precision or ind.precision)


def _peak_sql(names: list[str]) -> str:
    cols = ", ".join(f"max({_value_sql(BY_NAME[n])}) AS {n}" for n in names)
    return f"SELECT {cols} FROM painel HAVING count(*) > 0"


RECOVERED_CASES_SQL = _peak_sql(["Casos_Recuperados"])
UNDER_FOLLOW_UP_SQL = _peak_sql(["Em_Acompanhamento"])
CUMULATIVE_CASES_SQL = _peak_sql(["Casos_Acumulados"])
NEW_CASES_SQL = _peak_sql(["Casos_Novos"])
INCIDENCE_SQL = _peak_sql(["Incidencia"])
CUMULATIVE_DEATHS_SQL = _peak_sql(["Obitos_Acumulados"])
NEW_DEATHS_SQL = _peak_sql(["Obitos_Novos"])
LETHALITY_SQL = _peak_sql(["Letalidade"])
MORTALITY_SQL = _peak_sql(["Mortalidade"])
HEADLINE_INDICATORS_SQL = _peak_sql([i.name for i in INDICATORS])


def _snapshot_sql_cols() -> str:
    return ", ".join(f"{_value_sql(i, 18)} AS {i.name}" for i in INDICATORS)


def _latest_snapshot_sql() -> str:
    from boletim.plans.sql_text import GRAIN_SQL, TIE_BREAK_SQL, report_date_sql
    return f"""
WITH sel AS (
  SELECT * REPLACE ({report_date_sql()} AS data), {GRAIN_SQL} AS grain,
         CASE WHEN codmun IS NULL THEN estado END AS state_key
  FROM painel WHERE trim(regiao) = 'Nacional'
), dated AS (SELECT * FROM sel WHERE data IS NOT NULL),
on_last AS (SELECT * FROM dated WHERE data = (SELECT max(data) FROM dated)),
win AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY grain, codmun, state_key
                                 ORDER BY publicado_em DESC NULLS LAST, {TIE_BREAK_SQL}) rn
    FROM on_last) WHERE rn = 1)
SELECT regiao, estado, codmun, municipio, data, {_snapshot_sql_cols()} FROM win"""


LATEST_SNAPSHOT_SQL = _latest_snapshot_sql()


def _by_place_sql() -> str:
    from boletim.plans.sql_text import TIE_BREAK_SQL, with_current
    return with_current(f"""
, place AS (
  SELECT * FROM cur WHERE codmun IS NOT NULL OR estado IS NOT NULL
  UNION ALL BY NAME
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY data ORDER BY publicado_em DESC NULLS LAST, {TIE_BREAK_SQL}) AS rn
    FROM dated WHERE data IS NOT NULL AND codmun IS NULL AND estado IS NULL AND trim(regiao) = 'Nacional')
  WHERE rn = 1
), last_report AS (
  SELECT * FROM place QUALIFY row_number() OVER (PARTITION BY grain, codmun, state_key ORDER BY data DESC) = 1)
SELECT grain, codmun, estado, nfc_normalize(trim(municipio)) AS municipio, data,
       casosAcumulado, casosNovos, obitosAcumulado, obitosNovos, Recuperadosnovos, emAcompanhamentoNovos,
       {_value_sql(BY_NAME['Incidencia'], 18)} AS incidencia,
       {_value_sql(BY_NAME['Letalidade'], 18)} AS letalidade,
       {_value_sql(BY_NAME['Mortalidade'], 18)} AS mortalidade
FROM last_report""")


LATEST_SNAPSHOT_BY_PLACE_SQL = _by_place_sql()


def _national_daily_sql() -> str:
    from boletim.plans.sql_text import with_current
    return with_current(f"""
SELECT data, {_snapshot_sql_cols()} FROM cur
WHERE codmun IS NULL AND estado IS NULL AND trim(regiao) = 'Nacional'""")


NATIONAL_DAILY_DASHBOARD_SQL = _national_daily_sql()


def _state_daily_sql() -> str:
    from boletim.plans.sql_text import with_current
    return with_current(f"""
SELECT estado, data, {_snapshot_sql_cols()} FROM cur WHERE codmun IS NULL AND estado IS NOT NULL""")


STATE_DAILY_DASHBOARD_SQL = _state_daily_sql()


def _municipal_daily_sql() -> str:
    from boletim.plans.sql_text import with_current
    return with_current(f"""
SELECT codmun, estado, nfc_normalize(trim(municipio)) AS municipio, data, {_snapshot_sql_cols()}
FROM cur WHERE codmun IS NOT NULL""")


MUNICIPAL_DAILY_DASHBOARD_SQL = _municipal_daily_sql()
