"""The publish job and its parts: store the panel, save and send the indicator groups.

Group 1 (recovery) becomes two managed catalog tables, group 2 (cases) three
Snappy Parquet folders and group 3 (deaths) keyless JSON messages, one topic
per indicator.  The nine indicators are computed once per run, in one
aggregate, and checkpointed to the shared folder so every sink reads the
same single row instead of re-scanning the panel.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.plans.indicators import group_names, headline_indicators
from boletim.operators.revisions import current_panel, has_place
from boletim.plans.quality import csv_line_quarantine, parse_extract_lines
from boletim.plans.reports import normalize_date, regional_summary
from boletim.sinks.files import export_search_index, write_parquet_snappy
from boletim.sinks.messages import MessageSink, publish_messages
from boletim.sinks.tables import read_whole_table, write_managed_table, write_partitioned_table
from boletim.schema import PANEL_COLUMNS
from boletim.storage import path_exists, shared_dir

# Topic of each death-group indicator, spelled as the consumers subscribe to them ("obtidos" included).
DEATH_TOPICS = {
    "Obitos_Acumulados": "topic-obtidos_acumulados",
    "Obitos_Novos": "topic-obitos_novos",
    "Letalidade": "topic-letalidade",
    "Mortalidade": "topic-mortalidade",
}

# Catalog table of each recovery-group indicator.
RECOVERY_TABLES = {"Casos_Recuperados": "Recuperados", "Em_Acompanhamento": "Acompanhamento"}


def store_panel(panel: DataFrame, table: str, path: str, format: str = "parquet") -> DataFrame:
    """Replace the external panel table (one directory per municipality); return it read back."""
    normalized = normalize_date(panel.select(*[c for c in PANEL_COLUMNS if c in panel.columns]))
    write_partitioned_table(normalized, table, ["municipio"], path, format=format)
    stored = read_whole_table(panel.sparkSession, table, ["municipio"], path, format)
    return stored.select(*normalized.columns)


def death_messages(headline: DataFrame) -> DataFrame:
    """One keyless JSON message per death-group indicator of a headline row."""
    rows = [F.struct(F.lit(topic).alias("topic"), F.to_json(F.struct(F.col(name))).alias("value"))
            for name, topic in DEATH_TOPICS.items()]
    return headline.select(F.explode(F.array(*rows)).alias("m")).select(
        "m.topic", F.lit(None).cast("binary").alias("key"), "m.value")


def save_recovery_tables(headline: DataFrame, database: str, mode: str = "errorifexists") -> None:
    """Save each recovery indicator as its own managed table in ``database``."""
    for name, table in RECOVERY_TABLES.items():
        write_managed_table(headline.select(name), f"{database}.{table}", mode=mode)


def read_recovery_tables(spark: SparkSession, database: str) -> DataFrame:
    """``(table, indicator, value)`` for each recovery table read back."""
    frames = [spark.table(f"`{database}`.`{table}`").select(
        F.lit(table.lower()).alias("table"), F.lit(name).alias("indicator"),
        F.col(name).cast("bigint").alias("value")) for name, table in RECOVERY_TABLES.items()]
    return frames[0].unionByName(frames[1])


CASE_FOLDERS = group_names(2)


def save_case_folders(headline: DataFrame, root: str, mode: str = "errorifexists") -> None:
    """Write each case indicator to its own Snappy Parquet folder under ``root``."""
    for name in CASE_FOLDERS:
        write_parquet_snappy(headline.select(name).coalesce(1), f"{root}/{name}", mode=mode)


def read_case_folders(spark: SparkSession, root: str) -> DataFrame:
    """``(folder, value)`` for each case folder read back, values as text."""
    frames = [spark.read.parquet(f"{root}/{name}").select(
        F.lit(name).alias("folder"), F.col(name).cast("string").alias("value")) for name in CASE_FOLDERS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@dataclass(frozen=True)
class PublishTargets:
    """Where one publish run writes; keep it outside the input path."""
    database: str
    panel_path: str
    parquet_root: str
    messages: MessageSink
    overwrite: bool = False
    panel_format: str = "parquet"
    extra: dict[str, str] = field(default_factory=dict)


def existing_outputs(spark: SparkSession, targets: PublishTargets) -> list[str]:
    """Outputs of an earlier run that are in the way: catalog tables and non-Kafka folders."""
    tables = [f"{targets.database}.{t}" for t in ["municipio", *RECOVERY_TABLES.values()]]
    folders = [targets.panel_path, *[f"{targets.parquet_root}/{name}" for name in CASE_FOLDERS]]
    if targets.messages.path:
        folders.append(targets.messages.path)
    return [t for t in tables if spark.catalog.tableExists(t)] + [f for f in folders if path_exists(spark, f)]


def run_pipeline(panel: DataFrame, targets: PublishTargets) -> DataFrame:
    """Store the panel, publish the three indicator groups and return the regional summary.

    Without ``overwrite`` nothing is written if any output exists already; with it every output
    is replaced and the run gives the same results.  The indicators come from ``panel`` itself,
    which holds the same values as the many small files just stored.
    """
    spark = panel.sparkSession
    if not targets.overwrite and (found := existing_outputs(spark, targets)):
        raise FileExistsError(f"already published: {', '.join(found)}")
    mode = "overwrite" if targets.overwrite else "errorifexists"
    store_panel(panel, f"{targets.database}.municipio", targets.panel_path, targets.panel_format)
    shared_dir(spark)
    headline = headline_indicators(panel).checkpoint(eager=True)
    save_recovery_tables(headline, targets.database, mode)
    save_case_folders(headline, targets.parquet_root, mode)
    publish_messages(death_messages(headline), targets.messages, mode)
    return regional_summary(panel)


def publish_extracts(lines: DataFrame, targets: PublishTargets, quarantine_path: str) -> DataFrame:
    """The whole job from raw extract lines: load them, publish the indicators, return the regional summary.

    Lines that cannot load, and all lines of files with a wrong header, are kept with the reason
    under ``quarantine_path``.  Without ``overwrite`` nothing is written if any output exists.
    """
    spark = lines.sparkSession
    if not targets.overwrite:
        found = existing_outputs(spark, targets) + [p for p in [quarantine_path] if path_exists(spark, p)]
        if found:
            raise FileExistsError(f"already published: {', '.join(found)}")
    csv_line_quarantine(lines).write.mode("overwrite").parquet(quarantine_path)
    return run_pipeline(parse_extract_lines(lines), targets)


def place_day_id() -> Column:
    """Id of a place's report of one day in the dashboard's index."""
    day = F.date_format("data", "yyyy-MM-dd")
    return (F.when(F.col("codmun").isNotNull(), F.concat(F.lit("m:"), F.col("codmun").cast("string"), F.lit(":"), day))
            .when(F.col("estado").isNotNull(), F.concat(F.lit("e:"), F.col("estado"), F.lit(":"), day))
            .otherwise(F.concat(F.lit("n:"), day)))


INDEXED_COLUMNS = ["regiao", "estado", "municipio", "codmun", "data", "populacaoTCU2019",
                   "casosAcumulado", "casosNovos", "obitosAcumulado", "obitosNovos"]


FIRST_REFRESH_DAYS = 90  # how far back the first refresh of the dashboard's index looks


def refresh_dashboard_index(panel: DataFrame, path: str, index: str = "painel", since: datetime | None = None) -> DataFrame:
    """Write index entries of every place-day published or revised since the last refresh; return them.

    ``path`` keeps one numbered bulk file folder per refresh, and the latest publication that each
    one loaded, which is where the next refresh starts.  The first one takes what was published after
    ``since``, by default 90 days before the latest publication; an early ``since`` loads the whole
    panel.  Ids are stable, so loading all refreshes in turn leaves the index as one full load would.
    Reports without a publication time are left out; without new ones nothing is written.
    """
    spark = panel.sparkSession
    shared_dir(spark)
    published = panel.filter(F.col("publicado_em").isNotNull())
    newest = published.agg(F.unix_micros(F.max("publicado_em")).alias("until"))
    start = newest.select(F.col("until") - FIRST_REFRESH_DAYS * 86_400_000_000 if since is None else F.unix_micros(F.lit(since))).first()[0]
    loaded, number = f"{path}/loaded", 0
    if path_exists(spark, loaded):
        start, number = spark.read.parquet(loaded).agg(F.max("until"), F.count("*")).first()
    # The latest publication of a place-day wins, so older rows need not be looked at.
    fresh = current_panel(published.filter(has_place() & (F.col("publicado_em") > F.timestamp_micros(F.lit(start).cast("long")))))
    entries = fresh.withColumn("doc_id", place_day_id()).select(
        "doc_id", F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")).alias("index"))).alias("action"),
        F.to_json(F.struct(*INDEXED_COLUMNS)).alias("document")).checkpoint(eager=True)
    if not entries.isEmpty():
        entries.select(F.concat_ws("\n", "action", "document")).write.mode("overwrite").text(f"{path}/refresh={number}")
        newest.write.mode("append").parquet(loaded)
    return entries


def search_index_export(panel: DataFrame, path: str, index: str = "regional_summary",
                        mode: str = "errorifexists") -> DataFrame:
    """Write the regional summary as search-index bulk lines keyed by region."""
    return export_search_index(regional_summary(panel), index, ["Regiao"], path, mode)




# ---------------------------------------------------------------- the same results in plain SQL

def _publish_sql() -> dict[str, str]:
    from boletim.plans.indicators import BY_NAME, _value_sql
    from boletim.plans.reports import REGIONAL_SUMMARY_SQL

    def peak(name: str) -> str:
        return f"(SELECT max({_value_sql(BY_NAME[name])}) FROM painel)"

    nonempty = "(SELECT count(*) FROM painel) > 0"
    out = {}
    out["indicator_publish_run"] = REGIONAL_SUMMARY_SQL
    out["catalog_audit"] = f"""
SELECT 'covidbr' AS database, 'acompanhamento' AS "table", 'MANAGED' AS type,
       (CASE WHEN {nonempty} THEN 1 ELSE 0 END)::BIGINT AS rows
UNION ALL SELECT 'covidbr', 'municipio', 'EXTERNAL', (SELECT count(*) FROM painel)::BIGINT
UNION ALL SELECT 'covidbr', 'recuperados', 'MANAGED', (CASE WHEN {nonempty} THEN 1 ELSE 0 END)::BIGINT"""
    out["recovery_tables_save"] = " UNION ALL ".join(
        f"SELECT '{table.lower()}' AS \"table\", '{name}' AS indicator, {peak(name)}::BIGINT AS value "
        f"WHERE {nonempty}" for name, table in RECOVERY_TABLES.items())
    out["case_indicators_parquet"] = " UNION ALL ".join(
        f"SELECT '{name}' AS folder, {peak(name)}::VARCHAR AS value WHERE {nonempty}" for name in CASE_FOLDERS)
    out["death_indicator_messages"] = " UNION ALL ".join(
        f"SELECT '{topic}' AS topic, NULL::BLOB AS key, CASE WHEN {peak(name)} IS NULL THEN '{{}}' "
        f"ELSE '{{\"{name}\":' || {peak(name)}::VARCHAR || '}}' END AS value WHERE {nonempty}"
        for name, topic in DEATH_TOPICS.items())
    out["search_index_export"] = f"""
SELECT coalesce(Regiao, 'null') AS doc_id,
       '{{"index":{{"_index":"regional_summary","_id":' || to_json(coalesce(Regiao, 'null')) || '}}}}' AS action,
       regexp_replace(regexp_replace(to_json(json_object(
         'Regiao', Regiao, 'Casos', Casos, 'Obitos', Obitos, 'Atualizacao', Atualizacao))::VARCHAR,
         '"[A-Za-z_]+":null,', '', 'g'), ',?"[A-Za-z_]+":null', '', 'g') AS document
FROM ({REGIONAL_SUMMARY_SQL})"""
    return out


def _dashboard_index_sql() -> str:
    from boletim.plans.sql_text import TIE_BREAK_SQL
    fields = ", ".join(f"'{c}', {'strftime(data, $$%Y-%m-%d$$)' if c == 'data' else c}" for c in INDEXED_COLUMNS)
    from boletim.plans.sql_text import with_current
    return with_current(f"""
, place AS (
  SELECT * FROM cur WHERE codmun IS NOT NULL OR estado IS NOT NULL
  UNION ALL BY NAME
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY data ORDER BY publicado_em DESC NULLS LAST, {TIE_BREAK_SQL}) AS rn
    FROM dated WHERE data IS NOT NULL AND codmun IS NULL AND estado IS NULL AND trim(regiao) = 'Nacional')
  WHERE rn = 1
), ids AS (
  SELECT *, CASE WHEN codmun IS NOT NULL THEN 'm:' || codmun || ':' WHEN estado IS NOT NULL THEN 'e:' || estado || ':'
                 ELSE 'n:' END || strftime(data, '%Y-%m-%d') AS doc_id
  FROM place)
SELECT doc_id, '{{"index":{{"_index":"painel","_id":' || to_json(doc_id) || '}}}}' AS action,
       regexp_replace(regexp_replace(json_object({fields})::VARCHAR, '"[A-Za-z_0-9]+":null,', '', 'g'),
                      ',?"[A-Za-z_0-9]+":null', '', 'g') AS document
FROM ids WHERE publicado_em > (SELECT max(publicado_em) FROM painel) - INTERVAL 90 DAY""")


SQL_STATEMENTS = _publish_sql()
DASHBOARD_INDEX_REFRESH_SQL = _dashboard_index_sql()
INDICATOR_PUBLISH_RUN_SQL = SQL_STATEMENTS["indicator_publish_run"]
CATALOG_AUDIT_SQL = SQL_STATEMENTS["catalog_audit"]
RECOVERY_TABLES_SAVE_SQL = SQL_STATEMENTS["recovery_tables_save"]
CASE_INDICATORS_PARQUET_SQL = SQL_STATEMENTS["case_indicators_parquet"]
DEATH_INDICATOR_MESSAGES_SQL = SQL_STATEMENTS["death_indicator_messages"]
SEARCH_INDEX_EXPORT_SQL = SQL_STATEMENTS["search_index_export"]
