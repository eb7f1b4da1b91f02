"""Reports over the raw panel: regional summary, group maxima, date forms, rates, order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.functions.dates import report_date
from boletim.operators.relational import first_distinct, group_max, sort_by
from boletim.operators.revisions import grain, municipal, with_report_date
from boletim.plans.indicators import BY_NAME
from boletim.schema import PANEL_COLUMNS


def regional_summary(panel: DataFrame) -> DataFrame:
    """Per region: highest cumulative cases, highest cumulative deaths, latest report date.

    The three figures are independent maxima and may come from different rows;
    they are not regional totals.  National rows form their own ``Nacional``
    group and NULL regions another.  Ordered by region, NULL first.
    """
    dated = with_report_date(panel).select("regiao", "casosAcumulado", "obitosAcumulado",
                                           F.col("data").alias("day"))
    summary = group_max(dated, ["regiao"], {
        "Casos": "casosAcumulado", "Obitos": "obitosAcumulado", "_day": "day"})
    return sort_by(summary.select(
        F.col("regiao").alias("Regiao"), F.col("Casos").cast("bigint"), F.col("Obitos").cast("bigint"),
        F.date_format("_day", "yyyy-MM-dd").alias("Atualizacao")), ["Regiao"])


def state_group_max(panel: DataFrame) -> DataFrame:
    """Per state and grain, the independent maxima of each counter and of the report date."""
    rows = with_report_date(panel).withColumn("grain", grain())
    return group_max(rows, ["estado", "grain"], {
        "max_casosAcumulado": "casosAcumulado", "max_casosNovos": "casosNovos",
        "max_obitosAcumulado": "obitosAcumulado", "max_obitosNovos": "obitosNovos",
        "max_populacao": "populacaoTCU2019", "max_data": "data"})


def date_normalization(panel: DataFrame) -> DataFrame:
    """How each distinct raw report-date text is read: its day, ISO text and row count."""
    counts = panel.groupBy(F.col("data").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    day = report_date(F.col("raw"))
    return counts.select("raw", day.alias("day"), F.date_format(day, "yyyy-MM-dd").alias("text"), "rows")


def normalize_date(df: DataFrame, column: str = "data", as_string: bool = False) -> DataFrame:
    """Replace a report-date column with its calendar day (or its ``yyyy-MM-dd`` text)."""
    day = report_date(F.col(column))
    return df.withColumn(column, F.date_format(day, "yyyy-MM-dd") if as_string else day)


def per_row_rates(panel: DataFrame) -> DataFrame:
    """Incidence, lethality and mortality of every panel row, within the dashboard's bounds."""
    return panel.select(
        "arquivo", "publicado_em", "codmun", "estado", "regiao",
        BY_NAME["Incidencia"].value().alias("incidencia"),
        BY_NAME["Letalidade"].value().alias("letalidade"),
        BY_NAME["Mortalidade"].value().alias("mortalidade"))


def panel_sorted(panel: DataFrame) -> DataFrame:
    """The whole panel in total ascending order of region, municipality and date, NULLs first."""
    rows = panel.select("regiao", "estado", "municipio", "codmun", report_date("data").alias("data"),
                        "casosAcumulado", "obitosAcumulado", "arquivo", "publicado_em")
    return sort_by(rows, ["regiao", "municipio", "data", "codmun", "arquivo", "publicado_em"])


PREVIEW_ORDER = ["publicado_em", "arquivo", "codmun", "data", "casosAcumulado", "casosNovos",
                 "obitosAcumulado", "obitosNovos"]


def panel_preview(panel: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` distinct panel rows in a unique order, numbered from 1."""
    top = first_distinct(panel, [F.col(c).asc_nulls_first() for c in PREVIEW_ORDER], n)
    return top.select("position", *PREVIEW_ORDER, "estado", "municipio")


def top_k_incidence_places(panel: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` distinct municipal reports with the highest incidence, with place and date."""
    rows = (with_report_date(municipal(panel))
            .withColumn("incidencia", BY_NAME["Incidencia"].value(18))
            .filter(F.col("incidencia").isNotNull()))
    order = [F.col("incidencia").desc(), F.col("codmun").asc(), F.col("data").asc_nulls_last(),
             F.col("publicado_em").asc_nulls_first()]
    top = first_distinct(rows, order, k, position="rank")
    return top.select("rank", "codmun", "municipio", "estado", "data", "incidencia")


def first_municipality_name(panel: DataFrame) -> str | None:
    """The smallest non-empty name, as stored, of the smallest municipality code that has one."""
    named = panel.filter(F.col("codmun").isNotNull() & (F.col("municipio") != ""))
    return named.agg(F.min(F.struct("codmun", "municipio")).alias("first")).select("first.municipio").first()[0]


def partition_read(table: DataFrame, name: str | None) -> DataFrame:
    """All columns of a table partitioned by municipio for one exact name; only that partition is read."""
    rows = table.filter(F.col("municipio") == F.lit(name)) if name is not None else table.limit(0)
    return rows.select(*PANEL_COLUMNS)


# ---------------------------------------------------------------- the same results in plain SQL

def _reports_sql() -> dict[str, str]:
    from boletim.plans.sql_text import GRAIN_SQL, rate_sql, report_date_sql
    d = report_date_sql()
    out = {}
    out["regional_summary"] = f"""
SELECT regiao AS Regiao, max(casosAcumulado)::BIGINT AS Casos, max(obitosAcumulado)::BIGINT AS Obitos,
       strftime(max({d}), '%Y-%m-%d') AS Atualizacao
FROM painel GROUP BY regiao ORDER BY regiao NULLS FIRST"""
    out["state_group_max"] = f"""
SELECT estado, {GRAIN_SQL} AS grain, max(casosAcumulado) AS max_casosAcumulado,
       max(casosNovos) AS max_casosNovos, max(obitosAcumulado) AS max_obitosAcumulado,
       max(obitosNovos) AS max_obitosNovos, max(populacaoTCU2019) AS max_populacao, max({d}) AS max_data
FROM painel GROUP BY ALL"""
    out["date_normalization"] = f"""
SELECT data AS raw, {d} AS day, strftime({d}, '%Y-%m-%d') AS text, count(*)::BIGINT AS rows
FROM painel GROUP BY data"""
    out["per_row_rates"] = f"""
SELECT arquivo, publicado_em, codmun, estado, regiao,
       {rate_sql('casosAcumulado', 'populacaoTCU2019', 100_000, 5)} AS incidencia,
       {rate_sql('obitosAcumulado', 'casosAcumulado', 100, 5)} AS letalidade,
       {rate_sql('obitosAcumulado', 'populacaoTCU2019', 100_000, 4)} AS mortalidade
FROM painel"""
    out["panel_sorted"] = f"""
SELECT regiao, estado, municipio, codmun, {d} AS data, casosAcumulado, obitosAcumulado, arquivo, publicado_em
FROM painel
ORDER BY regiao NULLS FIRST, municipio NULLS FIRST, data NULLS FIRST, codmun NULLS FIRST,
         arquivo NULLS FIRST, publicado_em NULLS FIRST"""
    keys = ", ".join(f"{c} ASC NULLS FIRST" for c in PREVIEW_ORDER + PANEL_COLUMNS)
    out["panel_preview"] = f"""
SELECT row_number() OVER (ORDER BY {keys})::INTEGER AS position,
       {', '.join(PREVIEW_ORDER)}, estado, municipio
FROM (SELECT DISTINCT * FROM painel)
QUALIFY position <= 10"""
    all_cols = ", ".join(f"{c} ASC NULLS FIRST" for c in PANEL_COLUMNS + ["incidencia"])
    out["top_k_incidence_places"] = f"""
WITH rows AS (
  SELECT DISTINCT * REPLACE ({d} AS data) FROM painel WHERE codmun IS NOT NULL
), rated AS (
  SELECT *, {rate_sql('casosAcumulado', 'populacaoTCU2019', 100_000, 18)} AS incidencia FROM rows
)
SELECT row_number() OVER (ORDER BY incidencia DESC, codmun ASC, data ASC NULLS LAST,
                          publicado_em ASC NULLS FIRST, {all_cols})::INTEGER AS rank,
       codmun, municipio, estado, data, incidencia
FROM rated WHERE incidencia IS NOT NULL
QUALIFY rank <= 10"""
    stored = f"* REPLACE ({d} AS data, nullif(municipio, '') AS municipio)"
    out["panel_partitioned_store"] = f"SELECT {stored} FROM painel"
    out["panel_csv_table_store"] = out["panel_partitioned_store"]
    out["partition_read"] = f"""
WITH first AS (
  SELECT municipio AS name FROM painel WHERE codmun IS NOT NULL AND municipio <> ''
  ORDER BY codmun, municipio LIMIT 1)
SELECT * REPLACE ({d} AS data)
FROM painel WHERE municipio = (SELECT name FROM first)"""
    return out


SQL_STATEMENTS = _reports_sql()
REGIONAL_SUMMARY_SQL = SQL_STATEMENTS["regional_summary"]
STATE_GROUP_MAX_SQL = SQL_STATEMENTS["state_group_max"]
DATE_NORMALIZATION_SQL = SQL_STATEMENTS["date_normalization"]
PER_ROW_RATES_SQL = SQL_STATEMENTS["per_row_rates"]
PANEL_SORTED_SQL = SQL_STATEMENTS["panel_sorted"]
PANEL_PREVIEW_SQL = SQL_STATEMENTS["panel_preview"]
TOP_K_INCIDENCE_PLACES_SQL = SQL_STATEMENTS["top_k_incidence_places"]
PANEL_PARTITIONED_STORE_SQL = SQL_STATEMENTS["panel_partitioned_store"]
PANEL_CSV_TABLE_STORE_SQL = SQL_STATEMENTS["panel_csv_table_store"]
PARTITION_READ_SQL = SQL_STATEMENTS["partition_read"]
